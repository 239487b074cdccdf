"""Typed copies of text columns: numbers stored as text, cast with failures counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign, digits, and an optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """Double value of a decimal text (surrounding white space ignored); NULL when the text is not a decimal."""
    t = F.regexp_replace(text, r"^[\s\h]+|[\s\h]+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def coerce_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its parsed double (failed casts become NULL)."""
    return df.select(*[parse_decimal(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def coercion_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs in the source, texts that fail to parse, parsed values and their mean."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        v = parse_decimal(F.col(c))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_if(F.col(c).isNotNull() & v.isNull()).alias(f"{c}__failed"),
                 F.count(v).alias(f"{c}__converted"), F.avg(v).alias(f"{c}__mean")]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"),
                                           F.col(f"{c}__failed").alias("failed"),
                                           F.col(f"{c}__converted").alias("converted"),
                                           F.col(f"{c}__mean").alias("mean_value")) for c in cols]))
    return one.select("rows", stacked.alias("s")).select(
        "s.column", "rows", "s.nulls", "s.failed", "s.converted", "s.mean_value")
