"""Season schedules: the schedule in force, completed events, sprint weekends, circuits.

A schedule feed holds every landed version of every event. The version in
force for an event is the latest one landed by the as-of time; everything here
starts from it. Seasons are small (tens of events), so windows partitioned by
(series_id, race_year) stay small however many series the feed grows to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.text import location_slug
from formcast.session import as_timestamp_text, year_of

DEFAULT_AS_OF = "2026-07-01 00:00:00"
FIRST_SEASON = 2018
EVENT_KEY = ["series_id", "race_year", "race_round"]
SESSION_SLOTS = ["Session1", "Session2", "Session3", "Session4", "Session5"]


def as_of_lit(as_of):
    return F.lit(as_timestamp_text(as_of)).cast("timestamp_ntz")


def schedule_in_force(schedule_feed: DataFrame, as_of=DEFAULT_AS_OF, first_season: int = FIRST_SEASON) -> DataFrame:
    """Per (series_id, race_year, RoundNumber), the version landed last by as_of.

    Ties on landed_at go to the greatest seq. Seasons first_season to as_of's
    year. The pick is an aggregate (max_by), so each task pre-reduces its rows
    before the shuffle. race_round is added as an alias of RoundNumber.
    """
    cut = as_of_lit(as_of)
    others = [c for c in schedule_feed.columns if c not in ("series_id", "race_year", "RoundNumber")]
    return (
        schedule_feed.filter(
            (F.col("landed_at") <= cut) & F.col("race_year").between(first_season, year_of(as_of))
        )
        .groupBy("series_id", "race_year", "RoundNumber")
        .agg(F.max_by(F.struct(*others), F.struct("landed_at", "seq")).alias("v"))
        .select("series_id", "race_year", "RoundNumber", F.col("RoundNumber").alias("race_round"), "v.*")
    )


def completed_events(schedule_feed: DataFrame, as_of=DEFAULT_AS_OF, in_force: DataFrame | None = None) -> DataFrame:
    """Events a history load may take: each season up to its first future event.

    Within a series and season in round order, an event is kept while no event
    up to and including it (round 0 counted) is dated after as_of; round 0, a
    pre-season test, is never kept. A postponed round therefore ends its
    season's load even where later rounds were held.
    """
    events = in_force if in_force is not None else schedule_in_force(schedule_feed, as_of)
    upto = Window.partitionBy("series_id", "race_year").orderBy("RoundNumber").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    future_seen = F.max((F.col("EventDate") > as_of_lit(as_of)).cast("int")).over(upto)
    return (
        events.withColumn("_future_seen", future_seen)
        .filter((F.col("_future_seen") == 0) & (F.col("RoundNumber") != 0))
        .select(
            "series_id", "race_year", "race_round", F.col("EventName").alias("event_name"),
            F.col("EventDate").alias("event_date"), "seq",
        )
    )


def sprint_flags(events: DataFrame) -> DataFrame:
    """Add is_sprint and sprint_quali_name to schedule rows.

    A sprint weekend is a 2021-or-later event with a session slot equal to
    'Sprint' exactly; its sprint qualifying is 'SQ' before 2023 and
    'Sprint Shootout' from 2023.
    """
    any_sprint = F.coalesce(
        F.greatest(*[F.coalesce(F.col(s) == F.lit("Sprint"), F.lit(False)) for s in SESSION_SLOTS]), F.lit(False)
    )
    is_sprint = (F.col("race_year") >= 2021) & any_sprint
    return events.withColumn("is_sprint", is_sprint).withColumn(
        "sprint_quali_name",
        F.when(F.col("is_sprint") & (F.col("race_year") < 2023), F.lit("SQ"))
        .when(F.col("is_sprint"), F.lit("Sprint Shootout")),
    )


def sprint_weekends(schedule_feed: DataFrame, as_of=DEFAULT_AS_OF, in_force: DataFrame | None = None) -> DataFrame:
    """Every event in force, round 0 included, with its sprint flag and sprint-qualifying name."""
    events = in_force if in_force is not None else schedule_in_force(schedule_feed, as_of)
    return sprint_flags(events).select("series_id", "race_year", "race_round", "is_sprint", "sprint_quali_name")


def circuit_fields(events: DataFrame) -> DataFrame:
    """Add circuit_id, circuit_name, circuit_location and circuit_country to schedule rows.

    A complete nested record gives id, locality as name and country as both
    location and country. Otherwise all four come from the flat fields together,
    the id being the slug of Location; a partial record never mixes in.
    """
    c = F.col("Circuit")
    nested = c["circuitId"].isNotNull() & c["Location"]["locality"].isNotNull() & c["Location"]["country"].isNotNull()
    return (
        events.withColumn("_nested", F.coalesce(nested, F.lit(False)))
        .withColumn("circuit_id", F.when(F.col("_nested"), c["circuitId"]).otherwise(location_slug(F.col("Location"))))
        .withColumn("circuit_name", F.when(F.col("_nested"), c["Location"]["locality"]).otherwise(F.col("Location")))
        .withColumn("circuit_location", F.when(F.col("_nested"), c["Location"]["country"]).otherwise(F.col("Location")))
        .withColumn("circuit_country", F.when(F.col("_nested"), c["Location"]["country"]).otherwise(F.col("Country")))
        .drop("_nested")
    )


def derive_circuits(schedule_feed: DataFrame, as_of=DEFAULT_AS_OF, in_force: DataFrame | None = None) -> DataFrame:
    """One row per event in force with its circuit id, name, location and country."""
    events = in_force if in_force is not None else schedule_in_force(schedule_feed, as_of)
    return circuit_fields(events).select(
        "series_id", "race_year", "race_round", "circuit_id",
        F.col("circuit_name").alias("name"), F.col("circuit_location").alias("location"),
        F.col("circuit_country").alias("country"),
    )


def location_slugs(schedule_feed: DataFrame) -> DataFrame:
    """Each distinct landed Location with its fallback circuit id."""
    return schedule_feed.select(F.col("Location").alias("location")).distinct().withColumn(
        "slug", location_slug(F.col("location"))
    )


def future_sessions(schedule_feed: DataFrame, as_of=DEFAULT_AS_OF, season: int | None = None,
                    in_force: DataFrame | None = None) -> DataFrame:
    """Sessions still to run in a season, from the schedule in force.

    Events of the season (default: as_of's year) dated after as_of, except
    pre-season tests, give a race, plus a sprint on sprint weekends.
    event_idx numbers them from 0 per series in (race_round, session_type)
    order. Columns: series_id, race_round, session_type, event_idx.
    """
    season = season or year_of(as_of)
    events = in_force if in_force is not None else schedule_in_force(schedule_feed, as_of)
    upcoming = sprint_flags(
        events.filter((F.col("race_year") == season) & (F.col("EventDate") > as_of_lit(as_of))
                      & (F.col("RoundNumber") != 0))
    )
    sessions = upcoming.select(
        "series_id", "race_round",
        F.explode(F.when(F.col("is_sprint"), F.array(F.lit("R"), F.lit("S"))).otherwise(F.array(F.lit("R"))))
        .alias("session_type"),
    )
    order = Window.partitionBy("series_id").orderBy("race_round", "session_type")
    return sessions.withColumn("event_idx", (F.row_number().over(order) - 1).cast("int"))
