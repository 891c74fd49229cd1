"""The points model as it is used: fitted anew for every season on all earlier ones.

Squared error needs only sums of products, and those of earlier seasons add up. So every season's model comes from one pass over the rows, which sums
each season by itself; scaling and fitting work on the running totals, whose size depends on the number of inputs alone. Drivers and
teams are represented by their mean points in the seasons before the row's own, so no row ever sees its own season or a later one.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.ml.scaling import NUMERIC_FEATURES
from formcast.operators.lookups import look_up
from formcast.plans.storage import stored

IDS = {"driver_key": "driver_mean", "constructor_key": "team_mean"}
#: Inputs of the regression: numerics, their squares, and the two id representations.
INPUTS = [*NUMERIC_FEATURES, *IDS.values(), *(f"{name}_squared" for name in NUMERIC_FEATURES)]


def with_earlier_means(frame: DataFrame, key: str, name: str, smoothing: float = 10.0) -> DataFrame:
    """Add ``name``: the mean points of each ``key`` in earlier seasons, drawn towards the mean of all rows of those seasons.

    An id without earlier rows gets that mean, and the first season gets 0.
    """
    before = lambda *group: Window.partitionBy(*group).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    sums = frame.groupBy("race_year", key).agg(F.sum("points").alias("_sum"), F.count("points").alias("_n"))
    seasons = sums.groupBy("race_year").agg(F.sum("_sum").alias("_all"), F.sum("_n").alias("_rows"))  # one row for each season
    one = F.lit(0)
    means = seasons.select("race_year", F.coalesce(F.sum("_all").over(before(one)) / F.sum("_rows").over(before(one)), F.lit(0.0)).alias("_mean"))
    earlier = [F.coalesce(F.sum(c).over(before(key)), F.lit(0)) for c in ("_sum", "_n")]
    table = sums.select(key, "race_year", earlier[0].alias("_sum"), earlier[1].alias("_n")).join(F.broadcast(means), "race_year")
    table = table.select(key, "race_year", ((F.col("_sum") + F.col("_mean") * smoothing) / (F.col("_n") + smoothing)).alias(name))
    return look_up(frame, stored(table, "earlier-means"), [key, "race_year"])


def _fit(total: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of the constant and every input from summed products of (1, inputs, points)."""
    n = total[0, 0]
    mean = total[0, 1:] / n
    spread = total[1:, 1:] / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(spread.diagonal(), 0.0))
    scale[scale < 1e-9] = 1.0
    spread /= np.outer(scale, scale)
    weights = np.linalg.solve(spread[:-1, :-1] + np.eye(len(scale) - 1) * ridge / n, spread[:-1, -1]) * scale[-1] / scale[:-1]
    return np.r_[mean[-1] - weights @ mean[:-1], weights]


def evaluate_seasons(frame: DataFrame, ridge: float = 5.0) -> DataFrame:
    """Errors on each season but the first of a model fitted on all earlier rows of a training frame.

    Returns race_year, train_rows, test_rows, mse, mae, and baseline_mse, the error of always predicting the mean points of the training rows.
    """
    spark = frame.sparkSession
    for key, name in IDS.items():
        frame = with_earlier_means(frame, key, name)
    frame = stored(frame.select("race_year", F.col("points").cast("double").alias("points"), *NUMERIC_FEATURES, *IDS.values(),
                                *(F.pow(name, F.lit(2)).alias(f"{name}_squared") for name in NUMERIC_FEATURES)), "season-inputs")
    terms = [F.lit(1.0), *map(F.col, INPUTS), F.col("points")]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = frame.groupBy("race_year").agg(*(F.sum(terms[a] * terms[b]).alias(f"{a},{b}") for a, b in pairs)).orderBy("race_year").collect()

    total, models = np.zeros((len(terms), len(terms))), []
    for season in sums:
        own = np.zeros_like(total)
        for (a, b), value in zip(pairs, season[1:]):
            own[a, b] = own[b, a] = value
        if total[0, 0]:
            models.append((season["race_year"], int(total[0, 0]), float(total[0, -1] / total[0, 0]), _fit(total, ridge).tolist()))
        total += own
    models = spark.createDataFrame(models, "race_year int, train_rows bigint, mean double, weights array<double>")
    predicted = sum((F.get("weights", F.lit(n)) * term for n, term in enumerate(terms[1:-1], 1)), F.get("weights", F.lit(0)))
    error = F.col("points") - predicted
    return frame.join(F.broadcast(models), "race_year").groupBy("race_year", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.avg(F.pow(F.col("points") - F.col("mean"), 2)).alias("baseline_mse"))
