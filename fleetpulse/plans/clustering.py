"""Profiling and clustering of services.

Everything stays distributed: per-column statistics are single-row aggregates (a handful of
numbers reach the driver), medians are exact order statistics found by a distributed global
ranking, and the iterative clusterers keep only their prototypes on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.density_clusters import density_clusters
from fleetpulse.operators.mixed_clusters import mixed_clusters
from fleetpulse.operators.nearest_sets import nearest_sets
from fleetpulse.operators.neighbour_graphs import graph_layout, intersect_graphs, membership_graph, unite_graphs
from fleetpulse.operators.neighbours import nearest_points
from fleetpulse.operators.numbering import global_row_number
from fleetpulse.operators.principal_axes import feature_products, principal_axes

CATEGORICAL = ["season_of_year", "month_of_year", "day_of_week", "hour_of_day", "driver_id", "operator_id", "route_id"]
NUMERIC = ["perc_pressed_play_driver", "num_past_services_driver"]
TARGETS = ["did_service_end_on_time", "did_service_start_on_time", "has_reserved_stops_executed", "is_play_pressed"]
INPUT_COLUMNS = ["service_id", "timestamp", *CATEGORICAL, *NUMERIC, *TARGETS]
# Day names for day_of_week 1..7 (Sunday first).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def cluster_input(service_features: DataFrame) -> DataFrame:
    """Complete feature rows for clustering: incomplete rows dropped, play rate imputed, targets as text."""
    kept = service_features.dropna(subset=CATEGORICAL)
    mean = kept.agg(F.avg("perc_pressed_play_driver")).collect()[0][0]
    fill = F.lit(mean).cast("double") if mean is not None else F.lit(None).cast("double")
    as_text = lambda c: F.when(F.col(c).isNull(), F.lit("na")).otherwise(F.col(c).cast("int").cast("string"))
    return kept.select(
        "service_id", "timestamp", *CATEGORICAL,
        F.coalesce(F.col("perc_pressed_play_driver"), fill).alias("perc_pressed_play_driver"),
        "num_past_services_driver", *[as_text(c).alias(c) for c in TARGETS])


def _value_text(c: str) -> Column:
    if c == "day_of_week":
        return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col(c).cast("int"))
    return F.col(c).cast("string")


def category_shares(rows: DataFrame) -> DataFrame:
    """Count and percentage share of each non-NULL value of the categorical and target columns."""
    cols = CATEGORICAL + TARGETS
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _value_text(c).alias("value"))
                                           for c in cols])).alias("kv")).select("kv.column", "kv.value")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column").agg(F.sum("rows").alias("__total"))
    return counts.join(totals, "column").select(
        "column", "value", "rows", (F.col("rows") * F.lit(100.0) / F.col("__total")).alias("share"))


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median of the non-NULL values (mean of the two middle ones for an even count), by a distributed ranking."""
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return None
    ranked = global_row_number(vals, [F.col("v")], "__r")
    lo, hi = (n + 1) // 2, n // 2 + 1
    picked = ranked.filter(F.col("__r").isin(lo, hi)).select("v").collect()
    return sum(r["v"] for r in picked) / len(picked)


def feature_histograms(rows: DataFrame, cols: Sequence[str] = NUMERIC, bins: int = 20) -> DataFrame:
    """Equal-width histograms (empty bins included) and the median of each numeric column.

    A column without values has no bins.
    """
    spark = rows.sparkSession
    out = spark.createDataFrame([], "column string, bin int, lower double, upper double, rows bigint, median double")
    for c in cols:
        st = rows.agg(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")).collect()[0]
        lo, hi = st["lo"], st["hi"]
        median = exact_median(rows, c)
        if lo is None:
            continue
        width = (hi - lo) / bins
        v = F.col(c).cast("double")
        b = F.lit(1) if width == 0 else F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
        counts = rows.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
        grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        h = grid.join(counts, "bin", "left").select(
            F.lit(c).alias("column"), "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), F.lit(median).cast("double").alias("median"))
        out = out.unionByName(h)
    return out


def standard_scaled(rows: DataFrame, cols: Sequence[str] = NUMERIC, keys: Sequence[str] = ("service_id", "driver_id")
                    ) -> DataFrame:
    """Z-scores with the population standard deviation (0 where a column is constant)."""
    st = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).collect()[0]
    zs = []
    for c in cols:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        zs.append(z.alias(f"{c}_z"))
    return rows.select(*keys, *zs)


def one_hot(rows: DataFrame, cols: Sequence[str] = CATEGORICAL + TARGETS,
            keys: Sequence[str] = ("service_id", "driver_id")) -> DataFrame:
    """Sorted array of 'column=value' indicators, leaving out each column's first (least) level."""
    firsts = rows.agg(*[F.min(c).alias(c) for c in cols]).collect()[0]
    items = [F.when(F.col(c) != F.lit(firsts[c]), F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in cols]
    return rows.select(*keys, F.array_sort(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("active"))


# ---------------------------------------------------------------- k-prototypes

def _same_prototypes(a, b, tol: float = 1e-9) -> bool:
    for (na, ca), (nb, cb) in zip(a, b):
        if ca != cb:
            return False
        for c in na:
            x, y = na[c], nb[c]
            if (x is None) != (y is None) or (x is not None and abs(x - y) > tol * max(1.0, abs(x), abs(y))):
                return False
    return True


def k_prototypes(rows: DataFrame, k: int = 5, max_iter: int = 100, gamma: float | None = None, seed: int = 42,
                 numeric: Sequence[str] = NUMERIC, categorical: Sequence[str] = tuple(CATEGORICAL + TARGETS)) -> DataFrame:
    """Cluster mixed rows around k prototypes (Huang 1998): squared distance on numbers plus gamma per mismatch.

    Each round assigns rows to the nearest prototype (the prototypes are k small literals) and
    recomputes them with one aggregate: means for numbers, modes for categories.  Stops when no
    prototype changes.  Returns the input rows with a `cluster` column.
    """
    data = rows.select(*[F.col(c) for c in rows.columns],
                       *[F.col(c).cast("double").alias(f"__n_{c}") for c in numeric],
                       *[F.col(c).cast("string").alias(f"__c_{c}") for c in categorical])
    # A missing number stands at the column's mean, so that every row gets a cluster.
    means = data.agg(*[F.avg(f"__n_{c}").alias(c) for c in numeric]).first()
    data = data.fillna({f"__n_{c}": means[c] or 0.0 for c in numeric})
    if gamma is None:
        st = data.agg(*[F.stddev_pop(f"__n_{c}").alias(c) for c in numeric]).collect()[0]
        gamma = 0.5 * (sum((st[c] or 0.0) for c in numeric) / max(1, len(numeric))) or 1.0
    # Seeds differ from each other and depend on their values only, not on the order of rows.
    values = [f"__n_{c}" for c in numeric] + [f"__c_{c}" for c in categorical]
    seeds = data.select(*values).distinct().orderBy(F.xxhash64(*values, F.lit(seed)), *values).limit(k).collect()
    protos = [({c: r[f"__n_{c}"] for c in numeric}, {c: r[f"__c_{c}"] for c in categorical}) for r in seeds]

    def assign(df: DataFrame, protos) -> DataFrame:
        costs = []
        for i, (num, cat) in enumerate(protos):
            cost = F.lit(0.0)
            for c in numeric:
                cost = cost + (F.col(f"__n_{c}") - F.lit(num[c])) ** 2
            for c in categorical:
                cost = cost + F.when(F.col(f"__c_{c}").eqNullSafe(F.lit(cat[c])), F.lit(0.0)).otherwise(F.lit(gamma))
            costs.append(F.struct(cost.alias("cost"), F.lit(i).alias("cluster")))
        return df.withColumn("cluster", F.least(*costs)["cluster"] if len(costs) > 1 else F.lit(0))

    for _ in range(max_iter):
        labelled = assign(data, protos)
        agg = labelled.groupBy("cluster").agg(*[F.avg(f"__n_{c}").alias(c) for c in numeric],
                                              *[F.mode(f"__c_{c}", deterministic=True).alias(c)
                                                for c in categorical]).collect()
        new = list(protos)
        for r in agg:
            new[r["cluster"]] = ({c: r[c] for c in numeric}, {c: r[c] for c in categorical})
        if _same_prototypes(new, protos):
            break
        protos = new
    return assign(data, protos).select(*rows.columns, "cluster")


def hierarchical_clusters(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Top-down (bisecting k-means) flat clusters over the scaled numeric features and the category indicators."""
    from pyspark.ml.clustering import BisectingKMeans
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    scaled = standard_scaled(rows, NUMERIC, rows.columns)
    idx = [f"{c}__i" for c in CATEGORICAL]
    vec = [f"{c}__v" for c in CATEGORICAL]
    as_text = scaled.select(*[F.col(c) for c in scaled.columns if c not in CATEGORICAL],
                            *[F.col(c).cast("string").alias(c) for c in CATEGORICAL])
    indexed = StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep").fit(as_text).transform(as_text)
    encoded = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True).fit(indexed).transform(indexed)
    feats = VectorAssembler(inputCols=[f"{c}_z" for c in NUMERIC] + vec, outputCol="features").transform(encoded)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    return model.transform(feats).select(*rows.columns, "cluster")


# ---------------------------------------------------------------- cluster summaries

def cluster_profile(labelled: DataFrame, max_levels: int = 10) -> DataFrame:
    """Per cluster: quartiles of the numeric features, and shares of categories with at most `max_levels` levels."""
    j = rows = labelled
    num = j.groupBy("cluster").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(c) for c in NUMERIC])
    num_long = num.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("level"),
                 F.col(c)[0].cast("double").alias("q1"), F.col(c)[1].cast("double").alias("q2"),
                 F.col(c)[2].cast("double").alias("q3"), F.lit(None).cast("double").alias("share"))
        for c in NUMERIC])).alias("s")).select("cluster", "s.*")
    levels = rows.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL + TARGETS]).collect()[0]
    small = [c for c in CATEGORICAL + TARGETS if levels[c] <= max_levels]
    if not small:
        return num_long
    long = j.select("cluster", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"))
                                                   for c in small])).alias("kv")).select("cluster", "kv.*")
    cnt = long.groupBy("cluster", "feature", "level").agg(F.count(F.lit(1)).alias("n"))
    tot = cnt.groupBy("cluster", "feature").agg(F.sum("n").alias("t"))
    cat = cnt.join(tot, ["cluster", "feature"]).select(
        "cluster", "feature", "level", F.lit(None).cast("double").alias("q1"), F.lit(None).cast("double").alias("q2"),
        F.lit(None).cast("double").alias("q3"), (F.col("n") / F.col("t")).alias("share"))
    return num_long.unionByName(cat)


def cluster_score_summary(labels: DataFrame, latest_scores: DataFrame, bins: int = 20) -> DataFrame:
    """Per cluster: size, scored members, mean and median latest global score, and a 0-1 score histogram."""
    j = labels.join(latest_scores.select("service_id", "score_global"), "service_id", "left")
    b = F.least(F.floor(F.col("score_global") * bins).cast("int") + 1, F.lit(bins))
    hist = (j.filter(F.col("score_global").isNotNull()).groupBy("cluster", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("cluster").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("bin", "n")))).alias("histogram")))
    size = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), F.count("score_global").alias("scored"),
                                    F.avg("score_global").alias("mean_score"),
                                    F.percentile_approx("score_global", 0.5, 10_000).alias("median_score"))
    return size.join(hist, "cluster", "left")


# ---------------------------------------------------------------- neighbour graphs

def one_row_per_service(rows: DataFrame) -> DataFrame:
    """Of a service with several assigned drivers, the row of the smallest driver id."""
    others = [c for c in rows.columns if c not in ("service_id", "driver_id")]
    return rows.groupBy("service_id").agg(F.min(F.struct("driver_id", *others)).alias("first")).select("service_id", "first.*").select(*rows.columns)


def service_graphs(rows: DataFrame, categorical_neighbours: int = 150, numeric_neighbours: int = 15) -> dict[str, DataFrame]:
    """Similarity of services as weighted graphs (a, b, weight) over service ids, a below b.

    Categorical: nearest services by Dice distance over the category indicators.  Numeric: by Euclidean distance over
    the z-scores.
    """
    services = one_row_per_service(rows)
    scaled = standard_scaled(services)
    return {
        "categorical": membership_graph(nearest_sets(one_hot(services), "active", "service_id", categorical_neighbours), categorical_neighbours),
        "numeric": membership_graph(nearest_points(scaled, *[f"{c}_z" for c in NUMERIC], "service_id", numeric_neighbours), numeric_neighbours)}


def listed_graphs(graphs: dict[str, DataFrame]) -> DataFrame:
    """The graphs one after another, with their names as `view`."""
    parts = [g.select(F.lit(view).alias("view"), F.col("a").alias("service_a"), F.col("b").alias("service_b"), "weight") for view, g in graphs.items()]
    return reduce(DataFrame.unionAll, parts)


def combined_graphs(graphs: dict[str, DataFrame]) -> DataFrame:
    """Services that are alike in both ways (intersected) and in either way (united)."""
    both = graphs["categorical"], graphs["numeric"]
    return listed_graphs({"intersected": intersect_graphs(*both), "united": unite_graphs(*both)})


# ---------------------------------------------------------------- two-dimensional views

def embedding_2d(rows: DataFrame, graphs: dict[str, DataFrame]) -> DataFrame:
    """Two coordinates per row for the categorical, numeric, united and intersected views.

    Intersected: a layout of the graph of services that are alike in category and number; a service without such
    neighbours lies at 0.  The other views are those of `feature_views`.
    """
    layout = graph_layout(intersect_graphs(graphs["categorical"], graphs["numeric"]))
    placed = rows.select("service_id", "driver_id").join(layout, F.col("service_id").cast("string") == F.col("node"), "left")
    return feature_views(rows).unionAll(placed.select(
        "service_id", "driver_id", F.lit("intersected").alias("view"), F.coalesce("x", F.lit(0.0)).alias("x"), F.coalesce("y", F.lit(0.0)).alias("y")))


def dbscan_clusters(views: DataFrame, radius: float = 0.1, min_samples: int = 5) -> DataFrame:
    """Density clusters of services on the categorical view; noise is -1.

    Services are neighbours if they are nearer than `radius` times the view's spread (the root of its total variance).
    """
    points = views.where("view = 'categorical'").select("service_id", "driver_id", "x", "y")
    spread = points.agg(F.sqrt(F.var_pop("x") + F.var_pop("y"))).first()[0] or 1.0
    return density_clusters(points, "x", "y", "service_id", radius * spread, min_samples)


def feature_views(rows: DataFrame) -> DataFrame:
    """Two coordinates per row for the categorical, numeric and united views.

    Categorical: principal components of the category indicators, one for each value of each
    column however many drivers and routes there are.  Numeric: the two z-scores.  United:
    principal components of both blocks side by side.  Output is long: one row per input row and view.
    """
    scaled = standard_scaled(rows, NUMERIC, rows.columns)
    categories = {c: F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in CATEGORICAL + TARGETS}
    numbers = {f"{c}_z": F.col(f"{c}_z") for c in NUMERIC}
    entries = F.array(*[F.struct(f.alias("feature"), F.lit(1.0).alias("value")) for f in categories.values()],
                      *[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in numbers.items()])
    known = F.filter(entries, lambda e: e["feature"].isNotNull() & e["value"].isNotNull())
    products = feature_products(scaled.select(known.alias("entries")), "entries")
    is_number = lambda c: F.col(c).isin(*numbers)
    axes = {"categorical": principal_axes(products.where(~is_number("a") & ~is_number("b"))), "united": principal_axes(products)}

    weights = axes["united"].select("feature", F.array("x", "y").alias("united")).join(
        axes["categorical"].select("feature", F.array("x", "y").alias("categorical")), "feature", "left")
    of_numbers = {r["feature"]: r["united"] for r in weights.where(is_number("feature")).collect()}
    placed = scaled
    for c, feature in categories.items():
        placed = placed.withColumn("feature", feature).join(weights, "feature", "left").drop("feature").withColumnsRenamed(
            {view: f"__{view}_{c}" for view in axes})

    def place(view: str, k: int) -> Column:
        parts = [F.col(f"__{view}_{c}")[k] for c in categories]
        if view == "united":
            parts += [v * F.lit(of_numbers[c][k]) for c, v in numbers.items() if c in of_numbers]
        return sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))

    views = F.array(*[F.struct(F.lit(view).alias("view"), x.alias("x"), y.alias("y")) for view, x, y in [
        ("categorical", place("categorical", 0), place("categorical", 1)),
        ("numeric", *numbers.values()),
        ("united", place("united", 0), place("united", 1))]])
    return placed.select("service_id", "driver_id", F.explode(views).alias("v")).select("service_id", "driver_id", "v.*")


# ---------------------------------------------------------------- clusters by mixed distance

def rows_of_month(rows: DataFrame, month: date) -> DataFrame:
    """The rows of one calendar month or, if it has none, of the last month that has."""
    month_of = F.trunc(F.col("timestamp").cast("date"), "month")
    wanted, last = rows.agg(F.max(F.when(month_of == F.lit(month), month_of)), F.max(month_of)).first()
    return rows.where(month_of == F.lit(wanted or last).cast("date"))


def mixed_cluster_sizes(rows: DataFrame, eps: float = 0.25) -> DataFrame:
    """Size and smallest service of each cluster of services with a mixed distance up to `eps`, and one row for all others."""
    labels = mixed_clusters(rows.select("service_id", *NUMERIC, *CATEGORICAL), tuple(NUMERIC), CATEGORICAL, eps)
    totals = F.count("service_id").alias("members"), F.min("service_id").alias("smallest_service_id")
    clusters = labels.where("cluster != -1").groupBy("cluster").agg(*totals).drop("cluster")
    noise = labels.where("cluster = -1").agg(*totals)
    return clusters.select(F.lit(False).alias("is_noise"), "*").unionAll(noise.select(F.lit(True).alias("is_noise"), "*"))
