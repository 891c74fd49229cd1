"""Per-driver scoring profiles from history: latest team, form, qualifying profile,
DNF rate and the noise scale, with cold-start defaults for newcomers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.features import (
    DRIVER, driver_form_latest, quali_profile, results_with_quali, team_form_latest, team_round_points,
    with_dnf, with_quali_fallback,
)

COLD_START = {"driver_form": 0.0, "team_form": 0.0, "q_proxy": 10.0, "q_stdev": 3.0, "dnf_rate": 0.05}
PROFILE_FIELDS = ["driver_form", "team_form", "q_proxy", "q_stdev", "dnf_rate"]


def latest_team(results: DataFrame) -> DataFrame:
    """Team of each driver's last result with a known team, per series."""
    return (
        results.filter(F.col("constructor_id").isNotNull())
        .groupBy(*DRIVER)
        .agg(F.max_by(F.struct("constructor_id", "race_year", "race_round"),
                      F.struct("race_year", "race_round", "session_type", "seq")).alias("t"))
        .select(*DRIVER, "t.constructor_id", "t.race_year", "t.race_round")
    )


def dnf_rate(results: DataFrame) -> DataFrame:
    """Share of each driver's results in a series that did not finish."""
    return with_dnf(results).groupBy(*DRIVER).agg(
        F.avg("dnf").alias("dnf_rate"), F.count(F.lit(1)).alias("rows"))


def points_stddev(results: DataFrame) -> DataFrame:
    """Sample standard deviation of points per series, plus an all-series row (series_id null)."""
    return results.rollup("series_id").agg(
        F.count(F.lit(1)).alias("rows"), F.stddev_samp("points").alias("points_sd"))


def series_points_sd(results: DataFrame) -> DataFrame:
    return results.groupBy("series_id").agg(F.stddev_samp("points").alias("sigma"))


class HistoryStats:
    """Per-entity statistics of a results history, built once and joined to any roster."""

    def __init__(self, results: DataFrame, qualifying: DataFrame):
        self.results = results
        self.qualifying = qualifying
        self.driver_form = driver_form_latest(results).select(*DRIVER, "driver_form")
        self.team_form = team_form_latest(team_round_points(results)).select(
            "series_id", F.col("constructor_id").alias("team_id"), "team_form")
        filled = with_quali_fallback(results_with_quali(results, qualifying))
        self.quali = quali_profile(filled).select(*DRIVER, "q_proxy", "q_stdev")
        self.dnf = dnf_rate(results).select(*DRIVER, "dnf_rate")
        self.latest_team = latest_team(results).select(*DRIVER, F.col("constructor_id").alias("historical_team"))

    def raw_profiles(self, roster: DataFrame, series_col: str = "series_id") -> DataFrame:
        """Join the statistics to a roster with series_id, driver_id and team_id; nulls where unknown."""
        return (
            roster.join(self.driver_form, DRIVER, "left")
            .join(self.team_form, ["series_id", "team_id"], "left")
            .join(self.quali, DRIVER, "left")
            .join(self.dnf, DRIVER, "left")
        )


def fill_cold_start(profiles: DataFrame) -> DataFrame:
    """Replace each missing profile value with its cold-start default."""
    return profiles.select(
        *[c for c in profiles.columns if c not in PROFILE_FIELDS],
        *[F.coalesce(F.col(c).cast("double"), F.lit(COLD_START[c])).alias(c) for c in PROFILE_FIELDS],
    )


def filled_fields(profiles: DataFrame) -> F.Column:
    """Names of the defaulted fields joined by ',' ('' when none)."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in PROFILE_FIELDS])


def resolve_roster(standings: DataFrame, stats: HistoryStats) -> DataFrame:
    """Live team when the standings name one, else the driver's latest team in history."""
    return standings.join(stats.latest_team, DRIVER, "left").select(
        "series_id", "driver_id", F.col("constructor_id").alias("live_team"), "historical_team",
        F.coalesce(F.col("constructor_id"), F.col("historical_team")).alias("team_id"),
        *[c for c in standings.columns if c not in ("series_id", "driver_id", "constructor_id")],
    )
