"""Tables that change by versions and are kept in hash buckets.

A version is a short list of folders, one for each bucket of keys.  A change writes only the buckets that hold its
keys; the new list names the old folders of all others.  The list is written last, so readers see a change as a
whole or not at all, and a change that failed is simply made again.  Nothing is removed here: folders that
the newest list does not name can be deleted once no job reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.merge import merge_upsert
from fleetpulse.session import written


def _versions(spark: SparkSession, folder: str, part: str = "") -> list[tuple[int, str, bool]]:
    """Number and path of each version in a folder, and whether it, or the named part of it, was written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    found = [(int(n[1:].split("-")[0]), f"{folder.rstrip('/')}/{n}") for n in names if n.startswith("v")]
    return [(number, p, fs.exists(path(f"{p}/{part}/_SUCCESS" if part else f"{p}/_SUCCESS"))) for number, p in sorted(found)]


def new_version(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/v{number:012d}-{uuid.uuid4().hex[:8]}"


def next_number(spark: SparkSession, folder: str) -> int:
    """A number above those of all versions, unfinished ones included."""
    return max((number for number, _, _ in _versions(spark, folder)), default=0) + 1


def newest_version(spark: SparkSession, folder: str, before: int | None = None, part: str = "") -> str | None:
    """Path of the newest finished version, of those numbered below `before` if that is given."""
    return max(((n, p) for n, p, done in _versions(spark, folder, part) if done and (before is None or n < before)), default=(0, None))[1]


def read_table(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The table as of its newest version, or None if it has none."""
    version = newest_version(spark, folder, before)
    return spark.read.parquet(*[f"{folder}/{r['rows']}" for r in spark.read.parquet(version).collect()]) if version else None


def upsert_table(spark: SparkSession, folder: str, number: int, changes: DataFrame, key: str = "id", stamp: str | None = None,
                 buckets: int = 16) -> None:
    """Merges `changes` (one row per key) into the version before `number` and writes the result as version `number`.

    `stamp` works as in `merge_upsert`.  The number of buckets is fixed by the first version.  It should grow with the table, to about one for
    each gigabyte; the driver holds one short row for each.
    """
    version = newest_version(spark, folder, before=number)
    listed = spark.read.parquet(version).collect() if version else []
    places = {r["bucket"]: r["rows"] for r in listed}
    buckets = listed[0]["buckets"] if listed else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    changes = written(spark, changes, "changes")
    touched = [r[0] for r in changes.select(bucket).distinct().collect()]
    name = f"rows-{uuid.uuid4().hex}"
    if touched:
        old = [f"{folder}/{places[b]}" for b in touched if b in places]
        merged = merge_upsert(spark.read.parquet(*old) if old else None, changes, key, stamp)
        merged.withColumn("__bucket", bucket).hint("rebalance", "__bucket").write.partitionBy("__bucket").parquet(f"{folder}/{name}")
        places |= {b: f"{name}/__bucket={b}" for b in touched}
    elif not places:
        changes.write.parquet(f"{folder}/{name}")
        places = {0: name}
    current = spark.createDataFrame([(b, rows, buckets) for b, rows in sorted(places.items())], "bucket int, rows string, buckets int")
    current.coalesce(1).write.parquet(new_version(folder, number))
