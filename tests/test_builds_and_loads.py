"""Properties of the written outputs: rebuilds are identical, incremental loads equal a full load."""

import os

from fleetpulse import jobs
from fleetpulse.config import epoch_ms
from fleetpulse.sources import warehouse
from fleetpulse.sources.tables import Tables
from fleetpulse.sources.versions import newest_version, read_table, upsert_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_build_counts_and_rebuild_is_identical(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    first_dir, counts = jobs.build_models(spark, tables)
    assert [m for m, _ in counts] == list(jobs.BUILD_ORDER)
    chain = jobs.ModelChain(spark, tables, materialize=False)
    assert dict(counts)["service_stops"] == chain.service_stops.count()
    assert dict(counts)["service_facts"] == chain.service_facts.count()
    second_dir, _ = jobs.build_models(spark, tables)
    for name in ("passenger_list", "service_facts", "service_stops", "service_features"):
        assert _same(spark.read.parquet(f"{first_dir}/{name}"), spark.read.parquet(f"{second_dir}/{name}"))
    assert jobs.read_model(spark, "service_stops").inputFiles()[0].startswith(spark.read.parquet(f"{second_dir}/service_stops").inputFiles()[0].rsplit("/", 1)[0])


def test_incremental_load_equals_full_load_and_rerun(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    since, as_of = epoch_ms(jobs.LOAD_SINCE), epoch_ms(jobs.LOAD_AS_OF)
    for table in ("services", "ticket_consumptions", "ontime"):
        two = warehouse.two_run_load(spark, tables, table, since, as_of)
        again = warehouse.two_run_load(spark, tables, table, since, as_of)
        assert _same(two, again)
        if table != "services":
            full = Tables(spark, tables, as_of_ms=as_of).current(table)
            assert _same(two, full)


def test_a_change_leaves_other_buckets_untouched(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "id long, v string, at long"
    upsert_table(spark, table, 1, spark.createDataFrame([(k, "old", 5) for k in range(100)], schema), stamp="at")
    before = set(read_table(spark, table).inputFiles())
    upsert_table(spark, table, 2, spark.createDataFrame([(7, "new", 6)], schema), stamp="at")
    after = set(read_table(spark, table).inputFiles())
    assert len(before) > 10 and len(before - after) == 1 == len(after - before)
    # An older version of a row, and a change made a second time after its end was lost.
    for _ in range(2):
        upsert_table(spark, table, 3, spark.createDataFrame([(7, "late", 1), (200, None, 1)], schema), stamp="at")
    assert {r.id: r.v for r in read_table(spark, table).collect()} == {**dict.fromkeys(range(100), "old"), 7: "new", 200: None}
    assert {r.v for r in read_table(spark, table, before=2).collect()} == {"old"}


def test_tables_without_rows_or_versions(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_table(spark, table) is None
    nothing = spark.createDataFrame([], "id long, v string")
    upsert_table(spark, table, 1, nothing)
    assert read_table(spark, table).columns == ["id", "v"] and read_table(spark, table).count() == 0
    upsert_table(spark, table, 2, spark.createDataFrame([(1, "a"), (None, "b")], "id long, v string"))
    upsert_table(spark, table, 3, nothing)
    assert sorted(r.v for r in read_table(spark, table).collect()) == ["a", "b"]
    # A version whose list was not written to the end does not count.
    (tmp_path / "table" / "v000000000009-x").mkdir()
    assert "v000000000003-" in newest_version(spark, table)
