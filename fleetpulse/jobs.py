"""Ready-to-run jobs: each takes a Spark session and the folder of replicated tables.

These are the entry points a scheduler calls.  Each reads the tables it needs as current rows,
builds the model chain lazily and returns the result as a DataFrame; jobs whose purpose is to
write tables write them under the session's shared folder (`spark.checkpoint.dir`) and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import ModelConfig, epoch_ms
from fleetpulse.functions.columns import wall_clock
from fleetpulse.plans import checks, clustering, facts, features, forecast, operations, reports, scores
from fleetpulse.session import new_run_dir, shared_root, written
from fleetpulse.sources import change_log, coerce, layout, warehouse
from fleetpulse.sources.tables import Tables
from fleetpulse.sources.versions import new_version, newest_version, next_number


class ModelChain:
    """The fact and feature models over one folder of tables, each built once per job.

    With `materialize` (the default) the core fact models are written to the shared folder
    and read back before anything downstream uses them: later stages start from files instead
    of re-deriving the whole upstream plan, a model used by several consumers is computed once,
    and a lost executor costs a re-read rather than a recomputation of every upstream join.
    """

    MATERIALIZED = ("passengers", "passenger_list", "service_facts", "stop_visits", "service_stops")

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: ModelConfig | None = None,
                 tables: Tables | None = None, materialize: bool = True):
        self.spark = spark
        self.cfg = cfg or ModelConfig()
        self.t = tables or Tables(spark, tables_dir)
        self.materialize = materialize
        self._run_dir: str | None = None
        self._m: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._m:
            df = build()
            if self.materialize and name in self.MATERIALIZED:
                if self._run_dir is None:
                    self._run_dir = new_run_dir(self.spark, "model-chain")
                path = f"{self._run_dir}/{name}"
                df.write.mode("errorifexists").parquet(path)
                df = self.spark.read.parquet(path)
            self._m[name] = df
        return self._m[name]

    @property
    def passengers(self) -> DataFrame:
        """passenger_list without the row numbers (enough for counts)."""
        return self._get("passengers", lambda: facts.passenger_list(self.t, self.cfg, number_rows=False))

    @property
    def passenger_list(self) -> DataFrame:
        return self._get("passenger_list", lambda: facts.passenger_list(self.t, self.cfg))

    @property
    def service_facts(self) -> DataFrame:
        return self._get("service_facts", lambda: facts.service_facts(self.t, self.cfg, self.passengers))

    @property
    def stop_visits(self) -> DataFrame:
        return self._get("stop_visits", lambda: facts.stop_visits(self.t, self.service_facts))

    @property
    def service_stops(self) -> DataFrame:
        return self._get("service_stops", lambda: facts.service_stops(
            self.cfg, self.stop_visits, self.service_facts, self.passengers))

    @property
    def service_flags(self) -> DataFrame:
        return self._get("service_flags", lambda: features.service_flags(self.service_facts, self.cfg))

    @property
    def service_stop_rollups(self) -> DataFrame:
        return self._get("rollups", lambda: features.service_stop_rollups(self.service_stops))

    @property
    def service_features(self) -> DataFrame:
        return self._get("service_features", lambda: features.service_features(
            self.service_facts, self.service_stops, self.cfg, self.t.holidays))

    @property
    def driver_features(self) -> DataFrame:
        return self._get("driver_features", lambda: features.driver_features(
            self.service_features, self.service_facts, self.cfg))

    @property
    def operator_features(self) -> DataFrame:
        return self._get("operator_features", lambda: features.operator_features(self.service_facts, self.cfg))

    @property
    def route_features(self) -> DataFrame:
        return self._get("route_features", lambda: features.route_features(
            self.service_stops, self.service_facts, self.cfg))

    @property
    def route_stop_features(self) -> DataFrame:
        return self._get("route_stop_features", lambda: features.route_stop_features(self.service_stops))

    @property
    def future_service_features(self) -> DataFrame:
        return self._get("future_service_features", lambda: features.future_service_features(
            self.t, self.cfg, self.service_facts, self.service_stops))

    @property
    def service_scores(self) -> DataFrame:
        return self._get("service_scores", lambda: scores.service_scores(self.service_flags, self.service_stop_rollups))

    @property
    def driver_scores(self) -> DataFrame:
        return self._get("driver_scores", lambda: scores.driver_scores(self.driver_features))


# ---------------------------------------------------------------- routes, cities, incidents

def route_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.route_centroids(Tables(spark, tables_dir))


def nearest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.nearest_city(Tables(spark, tables_dir))


def service_incident_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.service_incident_codes(Tables(spark, tables_dir))


# ---------------------------------------------------------------- facts

def passenger_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).passenger_list


def service_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).service_facts


def stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).stop_visits


def service_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).service_stops


def stop_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stop_on_time_rate(ModelChain(spark, tables_dir).service_stops)


# ---------------------------------------------------------------- features

def service_stop_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).service_stop_rollups


def service_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).service_flags


def service_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = ModelChain(spark, tables_dir)
    return features.service_history_features(m.service_facts, m.service_stops, m.cfg)


def service_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).service_features


def future_service_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).future_service_features


def driver_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).driver_features


def operator_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).operator_features


def route_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).route_features


def route_stop_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).route_stop_features


# ---------------------------------------------------------------- reports

def service_first_last_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.service_first_last_stop(ModelChain(spark, tables_dir).service_stops)


def reconstruct_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = ModelChain(spark, tables_dir)
    return reports.reconstruct_schedule(m.t, m.stop_visits, m.service_facts)


def monthly_punctuality_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_punctuality_by_country(ModelChain(spark, tables_dir).service_stops)


def route_occupancy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_occupancy_by_month(ModelChain(spark, tables_dir).service_facts)


def approx_distinct_riders_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_riders_per_route(Tables(spark, tables_dir))


def approx_delay_quantiles_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_delay_quantiles_per_route(ModelChain(spark, tables_dir).service_stops)


# ---------------------------------------------------------------- scores

def service_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).service_scores


def driver_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelChain(spark, tables_dir).driver_scores


def operator_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.operator_scores(ModelChain(spark, tables_dir).operator_features)


def route_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.route_scores(ModelChain(spark, tables_dir).route_features)


def route_stop_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.route_stop_scores(ModelChain(spark, tables_dir).route_stop_features)


def top_drivers_per_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.top_drivers_per_operator(ModelChain(spark, tables_dir).driver_scores)


# Two scoring runs: a full run, then a rescoring of recent services the next morning.
FIRST_RUN_AT = datetime(2024, 2, 1, 6, 0, 0)
SECOND_RUN_AT = datetime(2024, 2, 2, 6, 0, 0)
SECOND_RUN_FROM = datetime(2023, 12, 1)


def build_score_history(spark: SparkSession, tables_dir: str, history_path: str | None = None, chain: ModelChain | None = None) -> str:
    """Append two scoring runs to a score history and return its path."""
    m = chain or ModelChain(spark, tables_dir)
    path = history_path or new_run_dir(spark, "score_history")
    s = m.service_scores
    scores.append_scores(s, FIRST_RUN_AT, path)
    recent = m.service_facts.filter(F.col("timestamp") >= wall_clock(SECOND_RUN_FROM)).select(
        F.col("id").alias("service_id")).distinct()
    scores.append_scores(s.join(recent, "service_id", "left_semi"), SECOND_RUN_AT, path)
    return path


def score_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(build_score_history(spark, tables_dir))


def latest_service_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.latest_scores(spark.read.parquet(build_score_history(spark, tables_dir)))


# ---------------------------------------------------------------- checks

def reconcile_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = ModelChain(spark, tables_dir)
    return checks.reconcile_services(m.t, m.cfg, m.service_facts)


def reconcile_stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = ModelChain(spark, tables_dir)
    return checks.reconcile_stop_visits(m.t, m.cfg, m.stop_visits, m.service_facts)


def null_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.null_time_profile(Tables(spark, tables_dir), ModelConfig())


def count_scoped_boardings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.count_scoped_boardings(Tables(spark, tables_dir), ModelConfig())


# ---------------------------------------------------------------- change rows and loads


# The incremental load used by the load jobs: everything up to the cut-off, then the changes
# after it, as the tables stood at one shared snapshot instant.
LOAD_SINCE = datetime(2023, 10, 1)
LOAD_AS_OF = datetime(2024, 3, 1)
SNAPSHOT_AT = datetime(2023, 10, 1)
CHANGES_AFTER = datetime(2024, 1, 15)


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services as they stood at the snapshot instant, flags unchanged, stamp kept."""
    snap = change_log.snapshot_as_of(change_log.read_changes(spark, tables_dir, "services"), "id",
                                     epoch_ms(SNAPSHOT_AT))
    return snap


def changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop-visit change row stamped after the cut-off (all versions kept)."""
    return change_log.changed_since(change_log.read_changes(spark, tables_dir, "ontime"), epoch_ms(CHANGES_AFTER))


def changed_since_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services to reload because the service or one of its assignations changed after the cut-off."""
    t = epoch_ms(CHANGES_AFTER)
    svc = change_log.with_flat_stamp(change_log.read_changes(spark, tables_dir, "services"))
    sa = change_log.with_flat_stamp(change_log.read_changes(spark, tables_dir, "service_assignation"))
    s = svc.groupBy(F.col("id").alias("service_id")).agg(
        F.max("source_timestamp").alias("service_changed_at"))
    a = sa.filter(F.col("service_id").isNotNull()).groupBy("service_id").agg(
        F.max("source_timestamp").alias("assignation_changed_at"))
    j = s.join(a, "service_id", "left")
    return j.filter((F.col("service_changed_at") > t) | F.coalesce(F.col("assignation_changed_at") > t, F.lit(False)))


def _load(table: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return warehouse.two_run_load(spark, tables_dir, table, epoch_ms(LOAD_SINCE), epoch_ms(LOAD_AS_OF))
    job.__name__ = f"load_{table}"
    job.__doc__ = f"Two-run incremental load of the {table} warehouse table."
    return job


def load_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("countries")(spark, tables_dir)


def load_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("sites")(spark, tables_dir)


def load_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("routes")(spark, tables_dir)


def load_route_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("route_stops")(spark, tables_dir)


def load_track_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("track_stops")(spark, tables_dir)


def load_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("services")(spark, tables_dir)


def load_service_assignation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("service_assignation")(spark, tables_dir)


def load_traffic_control_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("traffic_control_incidents")(spark, tables_dir)


def load_ontime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("ontime")(spark, tables_dir)


def load_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("bookings")(spark, tables_dir)


def load_ticket_consumptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load("ticket_consumptions")(spark, tables_dir)


def warehouse_load_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eleven tables loaded in order with one shared snapshot instant; rows per table."""
    return warehouse.warehouse_load(spark, tables_dir, epoch_ms(LOAD_SINCE), epoch_ms(LOAD_AS_OF))


ONTIME_NUMBER_TEXTS = ["arrivallat", "arrivallng", "arrivaldistance", "departurelat", "departurelng",
                       "departuredistance"]


def schema_coerce_ontime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a typed copy of current stop visits and report per column what failed to convert."""
    cur = Tables(spark, tables_dir).current("ontime")
    path = new_run_dir(spark, "ontime_typed")
    coerce.coerce_numbers(cur, ONTIME_NUMBER_TEXTS).write.mode("errorifexists").parquet(path)
    return coerce.coercion_report(cur, ONTIME_NUMBER_TEXTS)


def partitioned_services_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current services partitioned by service day, then count services per day read back."""
    path = new_run_dir(spark, "services_by_day")
    layout.write_partitioned_by_day(Tables(spark, tables_dir).current("services"), "timestamp", path)
    back = spark.read.parquet(path)
    return back.groupBy("service_date").agg(F.count(F.lit(1)).alias("services"))


def clustered_ontime_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current stop visits clustered by service and id, then summarise each service read back."""
    path = new_run_dir(spark, "ontime_by_service")
    layout.write_clustered(Tables(spark, tables_dir).current("ontime"), ["service_id", "id"], path)
    back = spark.read.parquet(path)
    return back.groupBy("service_id").agg(F.count(F.lit(1)).alias("visits"), F.min("id").alias("first_visit_id"),
                                          F.max("id").alias("last_visit_id"))


def booking_fallback_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each boarding's booking, found in the boarding itself, through its ticket or through the rider's plan."""
    return operations.boarding_bookings(Tables(spark, tables_dir))


# ---------------------------------------------------------------- daily operations

def detect_stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each tracked service reached and left each stop of its route, from GPS positions."""
    return operations.detect_stop_visits(Tables(spark, tables_dir))


def boarding_entitlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which boardings were covered by a booking, and why the others were not."""
    return operations.boarding_entitlement(Tables(spark, tables_dir))


def double_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers and vehicles that two services need at the same time."""
    return operations.double_assignments(Tables(spark, tables_dir))


def holiday_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services and passengers on each city's holidays against its ordinary days."""
    m = ModelChain(spark, tables_dir)
    return operations.holiday_ridership(m.service_facts, m.t.holidays)


HOLDOUT_FROM = datetime(2024, 1, 1)


def start_punctuality_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each planned service is to start on time, and how well that held for the last known ones."""
    m = ModelChain(spark, tables_dir)
    return forecast.start_punctuality_forecast(m.service_features, m.future_service_features, HOLDOUT_FROM)


def leg_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long buses take from stop to stop at each hour, against the plan."""
    return operations.leg_travel_times(ModelChain(spark, tables_dir).stop_visits)


# ---------------------------------------------------------------- profiling and clustering



def _cluster_input(spark: SparkSession, tables_dir: str, chain: ModelChain | None = None) -> DataFrame:
    """The rows to cluster; the features are written once, as means, levels and clusters read them many times."""
    features = (chain or ModelChain(spark, tables_dir)).service_features
    return clustering.cluster_input(written(spark, features.select(*clustering.INPUT_COLUMNS), "cluster-features"))


def cluster_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cluster_input(spark, tables_dir)


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.category_shares(_cluster_input(spark, tables_dir))


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.feature_histograms(_cluster_input(spark, tables_dir).checkpoint())


def standard_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.standard_scaled(_cluster_input(spark, tables_dir))


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.one_hot(_cluster_input(spark, tables_dir))


def k_prototypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.k_prototypes(_cluster_input(spark, tables_dir).checkpoint())


def hierarchical_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.hierarchical_clusters(_cluster_input(spark, tables_dir).checkpoint())


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _cluster_input(spark, tables_dir).checkpoint()
    return clustering.cluster_profile(clustering.k_prototypes(rows))


def cluster_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    chain = ModelChain(spark, tables_dir)
    labels = _density_clusters(spark, _cluster_input(spark, tables_dir, chain)).select("service_id", "cluster")
    return clustering.cluster_score_summary(labels, scores.latest_scores(spark.read.parquet(
        build_score_history(spark, tables_dir, chain=chain))))


# ---------------------------------------------------------------- nightly model build

BUILD_ORDER = ("passenger_list", "service_facts", "stop_visits", "service_stops", "service_features",
               "future_service_features", "driver_features", "operator_features", "route_features",
               "route_stop_features")


def models_dir(spark: SparkSession) -> str:
    """Where builds go unless told otherwise."""
    return f"{shared_root(spark).rstrip('/')}/models"


def read_model(spark: SparkSession, name: str, build_dir: str | None = None) -> DataFrame:
    """A model's table from the newest build that has finished it."""
    build = newest_version(spark, build_dir or models_dir(spark), part=name)
    if build is None:
        raise FileNotFoundError(f"no build of {name}")
    return spark.read.parquet(f"{build}/{name}")


def build_models(spark: SparkSession, tables_dir: str, build_dir: str | None = None,
                 cfg: ModelConfig | None = None) -> tuple[str, list[tuple[str, int]]]:
    """Build the ten models in dependency order, writing each as a table under `build_dir`.

    Every model is read back from its written table before the next one uses it, so each
    stage starts from files rather than from the whole upstream plan.  A table replaces that of the build before as
    soon as it is finished (see `read_model`), so a failure leaves all tables readable.  Returns this build's folder and the row count per model.
    """
    build_dir = build_dir or models_dir(spark)
    base = new_version(build_dir, next_number(spark, build_dir))
    # Each model is written here, so the chain need not keep a copy of its own.
    chain = ModelChain(spark, tables_dir, cfg, materialize=False)
    counts = []
    for name in BUILD_ORDER:
        df = getattr(chain, name)
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
        chain._m[name] = back
        if name == "passenger_list":
            chain._m["passengers"] = back.drop("reservation_id")
        counts.append((name, back.count()))
    return base, counts


def feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly build: ten model tables written in order; one row per model with its row count."""
    _, counts = build_models(spark, tables_dir)
    return spark.createDataFrame(counts, "model string, rows bigint")


def knn_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance to the 15th nearest and mean distance to the 15 nearest services in the scaled numeric features."""
    from fleetpulse.operators.neighbours import knn_distances_2d
    scaled = clustering.standard_scaled(_cluster_input(spark, tables_dir)).checkpoint()
    return knn_distances_2d(scaled, "perc_pressed_play_driver_z", "num_past_services_driver_z", 15,
                            ["service_id", "driver_id"])


def knn_dice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dice distance to the 150th nearest and mean distance to the 150 nearest services over category indicators."""
    from fleetpulse.operators.set_neighbours import knn_dice as dice_neighbours
    encoded = clustering.one_hot(_cluster_input(spark, tables_dir)).checkpoint()
    return dice_neighbours(encoded, "active", 150, ["service_id", "driver_id"])


def _service_graphs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    rows = _cluster_input(spark, tables_dir).checkpoint()
    return rows, {view: written(spark, graph, f"{view}-graph") for view, graph in clustering.service_graphs(rows).items()}


def fuzzy_neighbour_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which services are alike, by their categories and by their numbers, as weighted pairs."""
    return clustering.listed_graphs(_service_graphs(spark, tables_dir)[1])


def graph_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which services are alike both in category and number, and which in either."""
    return clustering.combined_graphs(_service_graphs(spark, tables_dir)[1])


def embedding_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two coordinates per clustering row for the categorical, numeric, united and intersected views."""
    return clustering.embedding_2d(*_service_graphs(spark, tables_dir))


def dbscan_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clusters of services that have their categories in common; noise is -1."""
    return _density_clusters(spark, _cluster_input(spark, tables_dir))


def _density_clusters(spark: SparkSession, rows: DataFrame) -> DataFrame:
    return clustering.dbscan_clusters(written(spark, clustering.feature_views(rows.checkpoint()), "feature-views"))


CLUSTERED_MONTH = date(2024, 1, 1)


def dbscan_gower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of one month's services that differ in at most a quarter of their features."""
    rows = written(spark, _cluster_input(spark, tables_dir), "cluster-input")
    return clustering.mixed_cluster_sizes(clustering.rows_of_month(rows, CLUSTERED_MONTH))
