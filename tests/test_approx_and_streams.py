"""Approximate reports stay within their stated error; streams equal the batch result across a restart."""

import os

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.sources.schemas import change_schema
from fleetpulse.sources.tables import Tables
from fleetpulse.streaming import upsert
from tests.compare import duck_connection


def test_distinct_riders_within_tolerance(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {(r.route_id, r.year_month): (r.riders, r.boardings)
           for r in jobs.approx_distinct_riders_per_route(spark, tables).collect()}
    t = Tables(spark, tables)
    tc = t.current("ticket_consumptions", ["booking_id", "service_id", "timestamp", "error"]).filter(~F.col("error"))
    j = (tc.join(t.current("bookings", ["user_id"]).withColumnRenamed("id", "booking_id"), "booking_id")
         .join(t.current("services", ["route_id"]).withColumnRenamed("id", "service_id"), "service_id"))
    exact = {(r.route_id, r.ym): (r.riders, r.boardings) for r in j.groupBy(
        "route_id", F.date_format("timestamp", "yyyy-MM").alias("ym")).agg(
        F.count_distinct("user_id").alias("riders"), F.count(F.lit(1)).alias("boardings")).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, (riders, boardings) in exact.items():
        assert got[key][1] == boardings
        if riders < 100:
            assert got[key][0] == riders
        close += abs(got[key][0] - riders) <= 0.05 * riders
    assert close >= 0.95 * len(exact)


def test_delay_quantiles_within_rank_tolerance(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    stops = jobs.ModelChain(spark, tables).service_stops
    values = {}
    for r in stops.filter(F.col("mins_delay").isNotNull()).select("route_id", "mins_delay").collect():
        values.setdefault(r.route_id, []).append(r.mins_delay)
    for r in jobs.approx_delay_quantiles_per_route(spark, tables).collect():
        v = sorted(values[r.route_id])
        assert r.visits == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(v) if x == got]
            target = q * len(v)
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * len(v) + 1


def _write_chunk(spark, rows, folder):
    spark.createDataFrame(rows, change_schema("ticket_consumptions")).coalesce(1).write.mode("append").parquet(folder)


def test_stream_upsert_survives_restart_and_late_versions(spark, tmp_path):
    src, target, cp = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "cp")
    counts = str(tmp_path / "counts")
    rows_dir, cp2 = str(tmp_path / "rows"), str(tmp_path / "cp2")

    def row(i, service, error, stamp):
        return (i, 1, service, None, error, None, None, None, None, None, None, (stamp,))

    # Made-up boardings: id 1 moves from service 10 to 20, an older version of it arrives late,
    # id 2 is replayed, id 3 turns into an error.
    _write_chunk(spark, [row(1, 10, 0, 100), row(2, 10, 0, 100), row(3, 20, 0, 100)], src)
    upsert.start_stream_upsert(spark, src, "ticket_consumptions", target, cp).awaitTermination()
    upsert.start_boardings_per_service(spark, src, rows_dir, counts, cp2).awaitTermination()
    _write_chunk(spark, [row(1, 20, 0, 300), row(2, 10, 0, 100)], src)
    _write_chunk(spark, [row(1, 10, 0, 200), row(3, 20, 1, 400)], src)
    upsert.start_stream_upsert(spark, src, "ticket_consumptions", target, cp).awaitTermination()
    upsert.start_boardings_per_service(spark, src, rows_dir, counts, cp2).awaitTermination()
    cur = {r.id: (r.service_id, r.error) for r in upsert.current_from_versions(spark, target, "ticket_consumptions").collect()}
    assert cur == {1: (20, False), 2: (10, False), 3: (20, True)}
    got = {r.service_id: (r.boardings, r.errors) for r in upsert.running_counts(spark, counts).collect()}
    assert got == {10: (1, 0), 20: (1, 1)}
