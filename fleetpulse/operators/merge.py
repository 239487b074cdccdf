"""Upsert ("MERGE") of change rows into a keyed table stored as files.

Parquet has no MERGE, so a merge is expressed as: the target rows whose key is absent from the
source, plus the source rows.  Matched keys take every column from the source (NULLs
included), new keys are inserted, and nothing is deleted.  The result is always written to a
new folder; a job never overwrites the files it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upsert(target: DataFrame | None, source: DataFrame, key: str | Sequence[str] = "id",
                 stamp: str | None = None) -> DataFrame:
    """Merge `source` (one row per key) into `target`.

    With `stamp`, a source row replaces a target row only when its stamp is not older, so a
    late-arriving old version never overwrites a newer one (both must carry the column).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if target is None:
        return source
    source = source.select(*target.columns)
    if stamp is None:
        kept = target.join(source.select(*keys), keys, "left_anti")
        return kept.unionByName(source)
    s = source.alias("s")
    t = target.alias("t")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    both = t.join(s, cond, "full_outer")
    take_source = F.col(f"t.{keys[0]}").isNull() | (
        F.col(f"s.{keys[0]}").isNotNull() & (F.col(f"s.{stamp}") >= F.col(f"t.{stamp}")))
    return both.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                         for c in target.columns])
