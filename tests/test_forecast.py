"""The punctuality forecast on made-up services whose drivers and hours decide how punctual they are."""

import math
import random
from datetime import datetime, timedelta

import pytest

from fleetpulse.plans.features import HISTORY_COLUMNS
from fleetpulse.plans.forecast import start_punctuality_forecast

COLUMNS = "service_id long, driver_id long, route_id long, timestamp timestamp_ntz, hour_of_day int, day_of_week int, did_service_start_on_time int"
SCHEMA = ", ".join([COLUMNS, *[f"{c} {'long' if c.startswith('num_') else 'double'}" for c in HISTORY_COLUMNS]])
HOLDOUT = datetime(2024, 1, 1)


def made_up(n, seed=3):
    rng, rows = random.Random(seed), []
    for k in range(n):
        driver, hour = rng.randrange(30), rng.randrange(6, 20)
        share = 0.9 - 0.02 * driver - (0.2 if hour in (8, 9) else 0)
        history = [None if rng.random() < 0.2 else rng.randrange(50) if c.startswith("num_") else share + rng.uniform(-0.1, 0.1) for c in HISTORY_COLUMNS]
        rows.append((k, driver, rng.randrange(9), HOLDOUT - timedelta(days=rng.randrange(-30, 200)), hour, rng.randrange(1, 8), int(rng.random() < share), *history))
    return rows


def log_loss(pairs):
    return -sum(math.log(min(max(p if y else 1 - p, 0.001), 0.999)) for y, p in pairs) / len(pairs)


def test_forecast_is_better_than_the_overall_share(spark):
    rows = made_up(4000)
    past = spark.createDataFrame([*rows, (9999, 1, 1, HOLDOUT, 8, 1, None, *[None] * len(HISTORY_COLUMNS)), rows[0], rows[0]], SCHEMA)
    new = (1, 777, 888, HOLDOUT, 8, 1, None, *[None] * len(HISTORY_COLUMNS))
    nobody = (2, None, None, HOLDOUT, None, None, None, *[None] * len(HISTORY_COLUMNS))
    found = start_punctuality_forecast(past, spark.createDataFrame([new, new, nobody], SCHEMA), HOLDOUT).collect()
    known = [r for r in rows if r[3] >= HOLDOUT]
    holdout = [r for r in found if r["split"] == "holdout"]
    assert len(holdout) == len(known) + 2 * (rows[0][3] >= HOLDOUT)
    planned = [r["on_time_probability"] for r in found if r["split"] == "future"]
    assert len(planned) == 3 and all(0 <= p <= 1 for p in planned)
    assert len({r["on_time_probability"] for r in found if r["driver_id"] == 777}) == 1
    share = sum(r[6] for r in rows if r[3] < HOLDOUT) / sum(r[3] < HOLDOUT for r in rows)
    loss = log_loss([(r["actual"], r["on_time_probability"]) for r in holdout])
    assert loss < 0.97 * log_loss([(r["actual"], share) for r in holdout])


@pytest.mark.parametrize(("training", "expected"), [([], 0.5), ([1, 1, 1], 0.8)])
def test_little_to_learn_from(spark, training, expected):
    history = [None] * len(HISTORY_COLUMNS)
    past = spark.createDataFrame([(k, 1, 1, HOLDOUT - timedelta(days=1), 8, 1, y, *history) for k, y in enumerate(training)] + [(50, 1, 1, HOLDOUT, 8, 1, 0, *history)], SCHEMA)
    found = start_punctuality_forecast(past, past.limit(0), HOLDOUT).collect()
    assert [(r["split"], r["actual"], r["on_time_probability"]) for r in found] == [("holdout", 0, pytest.approx(expected))]
