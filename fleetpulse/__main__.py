"""Run one job from the command line.

    python -m fleetpulse <job> <tables_dir> [--out PATH] [--show N]

Writes the job's result as Parquet to PATH (a new folder), or prints N rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark import SparkConf
from pyspark.sql import SparkSession

from fleetpulse import jobs
from fleetpulse.session import local_session


def available_jobs() -> list[str]:
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and inspect.signature(fn).return_annotation in ("DataFrame",):
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet change files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="cores as local[N] for a run outside of spark-submit")
    args = parser.parse_args(argv)
    if SparkConf().contains("spark.master"):  # set by spark-submit
        spark = SparkSession.builder.getOrCreate()
    else:
        spark = local_session("fleetpulse-cli", cores=(args.master or "local[*]").removeprefix("local[").removesuffix("]"))
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
