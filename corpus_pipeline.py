"""From raw documents to training shards, in five stages.

Each stage reads what the one before wrote.  All but the last return the columns of `documents`.
Rows are told apart by their place in the files, not by `doc_id`: null and repeated ids are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, mixing, near_duplicates, quality, queries, token_store
from fleetpulse.llm.written import written
from fleetpulse.session import new_run_dir

def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality network gives less than 0.3."""
    score = quality.quality_score(docs, queries.quality_network(spark, sf_dir))
    return docs.withColumn("__score", score).where("__score >= 0.3").drop("__score")


def with_row_number(docs: DataFrame) -> DataFrame:
    """Adds `__row`, which is the same each time that the same files are read."""
    return docs.withColumn("__row", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group whose members share 80% of their shingles."""
    rows = with_row_number(docs)
    groups = near_duplicates.near_duplicates(rows, similarity=0.8, id_column="__row")
    return rows.join(groups.where("not kept").select("__row"), "__row", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten successive words of a benchmark item."""
    rows = docs.select("text", F.struct("*").alias("__document"))
    found = decontamination.benchmark_hits(rows, queries.table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select("__document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their targets.

    A document is taken once for each time that at least half of its words lie in the mix, so it comes whole.  One without words is left out.
    """
    rows = with_row_number(docs)
    taken = mixing.taken_words(mixing.mix_sources(rows, id_column="__row"), "__row").where("size > 0").select(
        "__row", F.round(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    return (rows.join(taken, "__row").where("__times > 0")
            .withColumn("__repeat", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns))


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token ids to compressed shards and returns where each document lies in them."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(docs, path, queries.tokenizer("word_bpe_49k.json"), end_id=2)
    return token_store.read_token_store(spark, path, with_ids=False)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token store", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
