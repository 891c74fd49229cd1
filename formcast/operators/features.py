"""Rolling form features over the results history.

Every per-entity window is partitioned by (series_id, driver_id) or
(series_id, constructor_id) and ordered by the total order (race_year,
race_round, session_type, seq), with 'R' before 'S'; frames count rows and run
on across seasons. The team windows work on weekend totals, so the hot team
contributes one row per weekend, not one per result.

The "global" scope of training features averages a lagged value over adjacent
rows of the whole series, whichever entity they belong to. Such an order is
numbered by range partitions and averaged in blocks, so that no task has to
hold a whole series.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.ingest import NATURAL_KEY, WEEKEND
from formcast.operators.ordering import over_neighbours, with_places

ORDER = ["race_year", "race_round", "session_type", "seq"]
DRIVER = ["series_id", "driver_id"]
TEAM = ["series_id", "constructor_id"]
TEAM_WEEKEND = [*WEEKEND, "constructor_id"]


def align_quali_sessions(qualifying: DataFrame) -> DataFrame:
    """Qualifying rows relabelled to the session they set up: Q -> R, SQ / Sprint Shootout -> S."""
    relabel = (
        F.when(F.col("session_type") == "Q", F.lit("R"))
        .when(F.col("session_type").isin("SQ", "Sprint Shootout"), F.lit("S"))
    )
    return qualifying.withColumn("_st", relabel).filter(F.col("_st").isNotNull()).select(
        "series_id", "race_year", "race_round", F.col("_st").alias("session_type"), "driver_id",
        F.col("position").alias("quali_position"), "seq",
    )


def results_with_quali(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Each result with the qualifying position of the same driver in its setting-up session."""
    aligned = align_quali_sessions(qualifying).select(*NATURAL_KEY, "quali_position")
    return with_value_of(results.repartition("series_id"), aligned.repartition("series_id"), NATURAL_KEY, "quali_position")


def with_value_of(rows: DataFrame, table: DataFrame, key: list[str], column: str) -> DataFrame:
    """Add ``column`` of ``table``, which has one row for each value of ``key``; null where a key is missing or null.

    Rows and table meet in a window. Unlike a join it leaves them where they are when both are dealt out by a part of the key.
    """
    both = rows.withColumns({column: F.lit(None).cast(table.schema[column].dataType), "_row": F.lit(True)}).unionByName(
        table.select(*key, column), allowMissingColumns=True)
    known = reduce(and_, (F.col(k).isNotNull() for k in key))
    found = both.withColumn(column, F.when(known, F.max(column).over(Window.partitionBy(*key))))
    return found.where("_row").select(*key, *(c for c in rows.columns if c not in key), column)


def with_dnf(results: DataFrame, finished=("Finished",)) -> DataFrame:
    """dnf = 0 when status is exactly one of ``finished``, else 1 (null status included)."""
    return results.withColumn(
        "dnf", F.when(F.col("status").isin(*finished), F.lit(0)).otherwise(F.lit(1)).cast("int")
    )


def with_quali_fallback(rows: DataFrame) -> DataFrame:
    return rows.withColumn("quali_position_filled", F.coalesce(F.col("quali_position"), F.col("grid")))


def team_round_points(results: DataFrame) -> DataFrame:
    """Points per team and weekend, race and sprint together, with their row count."""
    return results.groupBy(*TEAM_WEEKEND).agg(
        F.sum("points").alias("team_points"), F.count(F.lit(1)).alias("rows")
    )


def driver_form_lagged(results: DataFrame, frame: int = 5) -> DataFrame:
    """Mean points of the driver's previous ``frame`` results in the series; 0 when none."""
    w = Window.partitionBy(*DRIVER).orderBy(*ORDER).rowsBetween(-frame, -1)
    return results.withColumn("driver_form", F.coalesce(F.avg("points").over(w), F.lit(0.0)))


def team_form_lagged(team_points: DataFrame, frame: int = 5) -> DataFrame:
    """Mean of the team's previous ``frame`` weekend totals in the series; 0 when none."""
    w = Window.partitionBy(*TEAM).orderBy("race_year", "race_round").rowsBetween(-frame, -1)
    return team_points.withColumn("team_form", F.coalesce(F.avg("team_points").over(w), F.lit(0.0)))


def driver_form_lagged_global(results: DataFrame, frame: int = 5) -> DataFrame:
    """The driver's previous points (lag), averaged over the current and previous
    ``frame - 1`` rows of the whole series, skipping nulls; 0 when all are null."""
    lag = F.lag("points").over(Window.partitionBy(*DRIVER).orderBy(*ORDER))
    return _mean_of_neighbours(results.withColumn("lag", lag), ORDER, frame, "driver_form_global")


def _mean_of_neighbours(rows: DataFrame, order: list[str], frame: int, name: str) -> DataFrame:
    placed = with_places(rows, ["series_id"], order, "_place").drop("_run")
    near = over_neighbours(placed, ["series_id"], "_place", frame - 1, name, F.avg("lag"))
    return near.withColumn(name, F.coalesce(name, F.lit(0.0))).drop("_place")


def team_form_lagged_global(team_points: DataFrame, frame: int = 5) -> DataFrame:
    """The team's previous weekend total (lag), averaged over adjacent team-weekend
    rows of the series ordered by (race_year, race_round, constructor_id)."""
    lag = F.lag("team_points").over(Window.partitionBy(*TEAM).orderBy("race_year", "race_round"))
    return _mean_of_neighbours(team_points.withColumn("lag", lag), ["race_year", "race_round", "constructor_id"], frame, "team_form_global")


def _latest(rows: DataFrame, key, order, n: int) -> DataFrame:
    """The last ``n`` rows per key in ``order`` (a window group limit in the plan)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def driver_form_latest(results: DataFrame, n: int = 5) -> DataFrame:
    """Mean points of each driver's last ``n`` results in the series, the latest included."""
    return _latest(results, DRIVER, ORDER, n).groupBy(*DRIVER).agg(
        F.avg("points").alias("driver_form"), F.count(F.lit(1)).cast("int").alias("rows_used")
    )


def team_form_latest(team_points: DataFrame, n: int = 5) -> DataFrame:
    """Mean of each team's last ``n`` weekend totals in the series."""
    return _latest(team_points, TEAM, ["race_year", "race_round"], n).groupBy(*TEAM).agg(
        F.avg("team_points").alias("team_form"), F.count(F.lit(1)).cast("int").alias("rows_used")
    )


def quali_profile(filled: DataFrame, n: int = 10) -> DataFrame:
    """Mean (q_proxy) and sample deviation (q_stdev) of the filled qualifying
    positions of each driver's last ``n`` results; q_stdev is null for one row."""
    return _latest(filled, DRIVER, ORDER, n).groupBy(*DRIVER).agg(
        F.avg("quali_position_filled").alias("q_proxy"),
        F.stddev_samp("quali_position_filled").alias("q_stdev"),
        F.count(F.lit(1)).cast("int").alias("rows_used"),
    )


def chronological_order(results: DataFrame) -> DataFrame:
    """1-based position of each result per driver and per series in time order."""
    placed = with_places(results.select(*NATURAL_KEY, "seq"), ["series_id"], ORDER, "_place")
    return placed.select(
        *NATURAL_KEY, "seq",
        F.row_number().over(Window.partitionBy(*DRIVER).orderBy(*ORDER)).cast("int").alias("driver_row"),
        F.col("_place").cast("int").alias("series_row"),
    )


def feature_table(results: DataFrame, qualifying: DataFrame, scope: str = "entity") -> DataFrame:
    """Each result with filled qualifying position, DNF flag, driver form and team form.

    scope='entity' uses true per-entity lagged windows; scope='global' the
    series-wide adjacent-row average. Team form joins on (series, year, round,
    team) and is 0 when absent. Row count equals the results.
    """
    if scope not in ("entity", "global"):
        raise ValueError("scope must be 'entity' or 'global'")
    rows = with_quali_fallback(with_dnf(results_with_quali(results, qualifying)))
    if scope == "entity":
        # All keys contain the series, by which the rows are dealt out, so that no window or aggregate moves them again.
        team = team_form_lagged(team_round_points(results.repartition("series_id"))).select(*TEAM_WEEKEND, "team_form")
        rows = with_value_of(driver_form_lagged(rows), team, TEAM_WEEKEND, "team_form")
    else:
        rows = driver_form_lagged_global(rows).withColumnRenamed("driver_form_global", "driver_form").drop("lag")
        team = team_form_lagged_global(team_round_points(results)).select(
            *TEAM_WEEKEND, F.col("team_form_global").alias("team_form"))
        rows = rows.join(team, TEAM_WEEKEND, "left")
    return rows.select(
        "seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id", "grid",
        "position", "points", "status", F.col("quali_position_filled").alias("quali_position"), "dnf",
        "driver_form", F.coalesce(F.col("team_form"), F.lit(0.0)).alias("team_form"),
    )


def training_frame(features: DataFrame) -> DataFrame:
    """Target, two ids ('unknown' for null) and four numerics as DOUBLE (0 for null)."""
    def num(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)

    return features.select(
        *NATURAL_KEY, "points",
        F.coalesce(F.col("driver_id"), F.lit("unknown")).alias("driver_key"),
        F.coalesce(F.col("constructor_id"), F.lit("unknown")).alias("constructor_key"),
        num("grid"), num("quali_position"), num("driver_form"), num("team_form"),
    )
