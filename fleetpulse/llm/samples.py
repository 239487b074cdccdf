"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text, modulo `parts`, is `part`."""
    return F.coalesce(F.pmod(F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")), F.lit(parts)) == part, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, parts: int, part: int, per_class: int,
                   id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, int]]:
    """At most `per_class` whole texts with label 0 and as many with label 1, none of them held out.

    The choice follows a hash of the ids, so it is the same each time.  Null labels and null texts are left out.
    """
    known = labels.where(~held_out(id_column, parts, part) & F.col(id_column).isNotNull()).select(id_column, F.col(label).alias("label"))
    order = F.xxhash64(id_column)
    chosen = [known.where(F.col("label") == value).distinct().orderBy(order, id_column).limit(per_class) for value in (0, 1)]
    # At most 2 * per_class ids and labels are broadcast.
    rows = (docs.where(F.col(text_column).isNotNull()).select(id_column, F.col(text_column).alias("text"))
            .join(F.broadcast(chosen[0].unionAll(chosen[1])), id_column).collect())
    return [(r["text"], int(r["label"])) for r in sorted(rows, key=lambda r: (r[id_column], r["text"], r["label"]))]
