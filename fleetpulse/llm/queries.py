"""Jobs over the corpus tables: each applies one operator to its whole table and returns a digest of the result."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    decontamination,
    exact_dedup,
    languages,
    manifest,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    samples,
    token_alignment,
    token_counts,
    token_store,
    toxicity,
    warc,
)
from fleetpulse.llm.written import written
from fleetpulse.session import new_run_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"), limit=512)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the pages as WARC archives and lists the captures read back from them."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(table(spark, sf_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, keep_payload=False))
    return captures.select(
        F.col("metadata.fields")["capture"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", F.regexp_extract("response.refers_to", r"^<urn:capture:(.*):response>$", 1).try_cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mixing.taken_words(mixing.mix_sources(table(spark, sf_dir, "documents")))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold ten successive words of a benchmark item, and how much of them is hit."""
    return decontamination.benchmark_hits(
        table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark")).drop("text")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), similarity=0.85)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' token ids to a compressed store and checks them as read back."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(table(spark, sf_dir, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_store.read_token_store(spark, path, with_ids=False)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels that are not held out."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    lexicon = toxicity.learn_lexicon(samples.labelled_texts(docs, labels, "toxic", parts=4, part=2, per_class=700))
    return _scored(docs, toxicity.toxicity_score(docs, lexicon), samples.held_out("doc_id", 4, 2))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a network trained on the labels that are not held out."""
    docs = table(spark, sf_dir, "documents")
    return _scored(docs, quality.quality_score(docs, quality_network(spark, sf_dir)), samples.held_out("doc_id", 5, 0))


def quality_network(spark: SparkSession, sf_dir: str) -> quality.Network:
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    return quality.fit(samples.labelled_texts(docs, labels, "quality", parts=5, part=0, per_class=600))


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document names an email or IP address, a card or a phone number."""
    docs = table(spark, sf_dir, "documents")
    spans = docs.select("doc_id", personal_data.find_spans(docs, personal_data.trained_selector()).alias("spans"))
    base = F.filter("spans", lambda s: s["by_format"])

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A Merkle root over all documents, each document's proof, and whether its claimed text still leads to the root.

    As a trial of the proofs, a third of the documents claim their text in lower case (A to Z only).
    """
    docs = table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(3)) == 0
    leaf = manifest.field_digest(*fields, F.col("text"))
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").cast("long").alias("id"), leaf.alias("digest"),
                         F.when(tampered, manifest.field_digest(*fields, lower)).alias("claimed"))
    proved = manifest.build_manifest(leaves.withColumn("claimed", F.coalesce("claimed", "digest")), ["id", "digest"])
    return proved.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of every document, learned from those that are not held out."""
    docs = table(spark, sf_dir, "documents")
    held_out = samples.held_out("doc_id", 4, 2)
    model = languages.learn_languages(docs.where("text is not null"), docs.where(~held_out & F.col("text").isNotNull()))
    return languages.find_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.share").alias("score"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are in all documents."""
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(table(spark, sf_dir, "documents"), *files)
    # The groups are kept as a digest only; they are longer than the texts.
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = written(spark, aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), "aligned-tokens")
    links = F.size("links").cast("long")
    return token_alignment.count_links(kept, *files).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "n_best", "count_sum", "groups_sha256")
