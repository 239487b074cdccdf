"""Streaming upserts of change rows, and running boarding counts per service.

A file stream of change rows is processed in micro-batches with `foreachBatch`.  Each batch
keeps the newest version of each id and merges it into the table of the batch before (a stored row
is replaced only by a version whose stamp is not older, so late or replayed versions are
harmless).  Only the hash buckets that hold changed ids are written again.  The
stream's checkpoint records which files were consumed; after a restart Spark reruns at most
the unfinished batch, which starts from the same earlier version, so no
change is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.sources.change_log import flags_to_boolean, latest_per_key, with_flat_stamp
from fleetpulse.sources.schemas import change_schema, columns_of
from fleetpulse.sources.versions import read_table, upsert_table


def newest_versions(batch: DataFrame, table: str) -> DataFrame:
    """Newest version of each id in a batch of change rows, flags as booleans, stamp kept."""
    cols = columns_of(table)
    latest = latest_per_key(with_flat_stamp(batch), "id", "source_timestamp", cols)
    return flags_to_boolean(latest.select(*cols, "source_timestamp"), table)


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, table_dir: str) -> None:
    """Merge one micro-batch into the table as the batch before left it."""
    upsert_table(spark, table_dir, batch_id, newest_versions(batch, table), stamp="source_timestamp")


def change_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Change rows of `table` as a file stream with the declared schema."""
    return (spark.readStream.schema(change_schema(table)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def start_stream_upsert(spark: SparkSession, source_dir: str, table: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; each micro-batch makes a new version of the target table."""
    writer = change_stream(spark, source_dir, table, files_per_batch).writeStream.foreachBatch(
        lambda df, bid: upsert_batch(spark, df, bid, table, table_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_from_versions(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """The upserted table without its stamp."""
    df = read_table(spark, table_dir)
    if df is None:
        return spark.createDataFrame([], change_schema(table)).drop("datastream_metadata")
    return df.select(*columns_of(table))


# ---------------------------------------------------------------- running boardings per service

COUNT_COLUMNS = "service_id bigint, boardings bigint, errors bigint, last_boarding timestamp_ntz"


def boardings_batch(spark: SparkSession, batch: DataFrame, batch_id: int, rows_dir: str, counts_dir: str) -> None:
    """Update the current boardings and recount only the services this batch touched.

    A service is touched when a boarding moves into it or out of it; its counts are rebuilt
    from its current rows, so a replaced version never stays counted.
    """
    newest = newest_versions(batch, "ticket_consumptions")
    upsert_table(spark, rows_dir, batch_id, newest, stamp="source_timestamp")
    before, current = read_table(spark, rows_dir, before=batch_id), read_table(spark, rows_dir, before=batch_id + 1)
    touched = newest.select("service_id")
    if before is not None:
        touched = touched.unionAll(before.join(newest.select("id"), "id", "left_semi").select("service_id"))
    touched = touched.where("service_id is not null").distinct()
    # A service that lost its last boarding keeps a row of zeros.
    counts = touched.join(current, "service_id", "left").groupBy("service_id").agg(
        F.count_if(~F.col("error")).alias("boardings"), F.count_if(F.col("error")).alias("errors"), F.max("timestamp").alias("last_boarding"))
    upsert_table(spark, counts_dir, batch_id, counts, key="service_id")


def start_boardings_per_service(spark: SparkSession, source_dir: str, rows_dir: str, counts_dir: str,
                                checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    return (change_stream(spark, source_dir, "ticket_consumptions", files_per_batch).writeStream
            .foreachBatch(lambda df, bid: boardings_batch(spark, df, bid, rows_dir, counts_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def running_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    df = read_table(spark, counts_dir)
    return df.where("boardings + errors > 0") if df is not None else spark.createDataFrame([], COUNT_COLUMNS)
