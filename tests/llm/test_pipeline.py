"""Each stage of the corpus pipeline on made-up documents with null and repeated ids and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string"


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.01"


def stored(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiorstln") for _ in range(rng.randint(2, 7))) for _ in range(words))


def row(doc_id, text, source="s"):
    return (doc_id, text, "en", source, None, "own column", "another")


def test_near_duplicates_keep_rows_with_null_and_repeated_ids(spark, tmp_path, folder):
    one, two, three = prose(1), prose(2), prose(3)
    docs = stored(spark, tmp_path, [row(1, one), row(1, two), row(2, f"{one} more"), row(None, three), row(None, f"{three} more"), row(None, None), row(None, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 5
    assert two in texts and None in texts and "" in texts
    assert len({one, f"{one} more"} & set(texts)) == len({three, f"{three} more"} & set(texts)) == 1


def test_benchmark_passages_leave_other_columns_alone(spark, tmp_path, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.size(F.split("text", " ")) > 12).first()["text"]
    docs = stored(spark, tmp_path, [row(1, f"before {item} after"), row(None, prose(4)), row(2, None), row(2, prose(5))])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in kept.collect()) == [(0, "own column"), (2, "own column"), (2, "own column")]


def test_mixing_takes_whole_documents_of_every_row(spark, tmp_path, folder):
    rows = [row(None if k % 3 else 7, prose(k), "ab"[k % 2]) for k in range(60)]
    mixed = corpus_pipeline.mix_to_weights(spark, stored(spark, tmp_path, [*rows, row(1, None), row(None, " ")]), folder)
    texts = [r["text"] for r in mixed.collect()]
    assert set(texts) <= {r[1] for r in rows}
    assert len(texts) == pytest.approx(90, abs=4)


def test_quality_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("n_chars > 300").limit(40)
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert 0 < kept.count() <= 40


def test_token_store_counts_every_row(spark, tmp_path, folder):
    docs = stored(spark, tmp_path, [row(1, "one two"), row(1, "one two"), row(None, None), row(3, "")])
    found = corpus_pipeline.store_token_ids(spark, docs, folder).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 1), (1, 3), (1, 3), (3, 1)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_tables(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
