"""How likely each planned service is to start on time, learned from past services.

Drivers, routes, hours and weekdays enter as their smoothed on-time shares among the training services, and
a logistic regression weighs these shares with the driver's and route's recent history.  A training
service sees the shares of the other folds only, so that a driver's few services do not predict themselves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import wall_clock
from fleetpulse.plans.features import HISTORY_COLUMNS
from fleetpulse.session import written

SHARES = ["driver_id", "route_id", "hour_of_day", "day_of_week"]
FOLDS = 5
#: Services at the overall share that every driver, route, hour and weekday starts with.
PRIOR = 20.0
KEYS = ["split", "service_id", "driver_id", "route_id", "timestamp", "actual"]


def _with_share(cases: DataFrame, column: str, overall: float) -> DataFrame:
    """Adds `share_<column>`, the log odds of an on-time start for the column's value.

    One row per value is joined; a value not seen in training has the overall share.
    """
    per_fold = cases.where("split = 'training'").groupBy(column, "fold").agg(F.count("*").alias("n"), F.sum("actual").alias("on_time"))
    totals = per_fold.groupBy(F.col(column).alias("__value")).agg(
        F.struct(F.sum("n").alias("n"), F.sum("on_time").alias("on_time")).alias("__all"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "on_time")))).alias("__folds"))
    own = F.col("__folds")[F.col("fold")]

    def others(field: str) -> Column:
        return F.coalesce(F.col("__all")[field] - F.coalesce(own[field], F.lit(0)), F.lit(0))

    share = (others("on_time") + PRIOR * overall) / (others("n") + PRIOR)
    return (cases.join(totals, F.col(column).eqNullSafe(F.col("__value")), "left")
            .withColumn(f"share_{column}", F.ln(share / (1 - share))).drop("__value", "__all", "__folds"))


def start_punctuality_forecast(past: DataFrame, future: DataFrame, holdout_from: datetime) -> DataFrame:
    """One row per known service from `holdout_from` on, with what happened, and per planned service.

    `past` has the feature columns and `did_service_start_on_time`; rows without it are left out.  Services before
    `holdout_from` are learned from.  Without any the probability is 0.5.
    """
    spark = past.sparkSession
    columns = [*{*SHARES, "service_id", "timestamp"}, *HISTORY_COLUMNS]
    early = F.col("timestamp") < wall_clock(holdout_from)
    known = past.where("did_service_start_on_time is not null").select(
        F.when(early, "training").otherwise("holdout").alias("split"), F.col("did_service_start_on_time").cast("int").alias("actual"), *columns)
    cases = known.unionByName(future.select(F.lit("future").alias("split"), F.lit(None).cast("int").alias("actual"), *columns))
    # Holdout and planned services belong to no fold, so they see the shares of all training services.
    fold = F.when(F.col("split") == "training", F.pmod(F.xxhash64("service_id"), F.lit(FOLDS)).cast("int")).otherwise(-1)
    cases = written(spark, cases.withColumn("fold", fold), "forecast-cases")
    training = cases.where("split = 'training'").agg(F.count("*").alias("n"), F.sum("actual").alias("on_time"), *[F.avg(c).alias(c) for c in HISTORY_COLUMNS]).first()
    if not training["n"] or training["on_time"] in (0, training["n"]):
        overall = (training["on_time"] or 0) + 1
        return cases.where("split <> 'training'").select(*KEYS, F.lit(overall / ((training["n"] or 0) + 2)).alias("on_time_probability"))
    for column in SHARES:
        cases = _with_share(cases, column, training["on_time"] / training["n"])
    # A history that does not exist counts as the mean one; long careers count by their logarithm.
    history = [F.ln(1 + F.coalesce(c, F.lit(0))).alias(f"h_{c}") if c.startswith("num_") else F.coalesce(F.col(c).cast("double"), F.lit(training[c] or 0.0)).alias(f"h_{c}")
               for c in HISTORY_COLUMNS]
    inputs = [*[f"share_{c}" for c in SHARES], *[f"h_{c}" for c in HISTORY_COLUMNS]]
    ready = VectorAssembler(inputCols=inputs, outputCol="features").transform(written(spark, cases.select(*KEYS, *inputs[:len(SHARES)], *history), "forecast-inputs"))
    model = LogisticRegression(labelCol="actual", regParam=0.01).fit(ready.where("split = 'training'"))
    return model.transform(ready.where("split <> 'training'").withColumn("label", F.lit(0.0))).select(
        *KEYS, vector_to_array("probability")[1].alias("on_time_probability"))
