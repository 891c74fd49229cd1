"""Live standings: id translation, the current table per series, display names,
request standings and season championship tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.text import full_name


def translate_ids(flat: DataFrame, driver_crosswalk: DataFrame, team_crosswalk: DataFrame) -> DataFrame:
    """Map external driver and first-team ids to stored ids; unmapped entries are rejected.

    The crosswalks are dimension-sized; the optimizer broadcasts them when
    their measured size is under the broadcast threshold and shuffles otherwise.
    """
    d = driver_crosswalk.select(F.col("external_id").alias("driver_ext_id"), F.col("stored_id").alias("_d"))
    t = team_crosswalk.select(F.col("external_id").alias("constructor_ext_id"), F.col("stored_id").alias("_t"))
    joined = flat.join(d, "driver_ext_id", "left").join(t, "constructor_ext_id", "left")
    reason = F.when(F.col("_d").isNull(), F.lit("unmapped_driver")).when(F.col("_t").isNull(), F.lit("unmapped_team"))
    ok = reason.isNull()
    return joined.select(
        *[c for c in flat.columns if c not in ("driver_ext_id", "constructor_ext_id", "given_name", "family_name",
                                             "points", "doc_id", "pos")],
        "doc_id", "pos",
        F.when(ok, F.col("_d")).alias("driver_id"), F.when(ok, F.col("_t")).alias("constructor_id"),
        "points", (~ok).alias("rejected"), reason.alias("reason"),
        "driver_ext_id", "given_name", "family_name",
    )


def latest_valid_documents(flat: DataFrame, order_cols=("fetched_at", "doc_id"), group=("series_id",)) -> DataFrame:
    """Per group, the doc_id of the greatest (fetched_at, doc_id) among documents with rows."""
    docs = flat.select(*group, "doc_id", *[c for c in order_cols if c != "doc_id"]).distinct()
    return docs.groupBy(*group).agg(F.max_by("doc_id", F.struct(*order_cols)).alias("doc_id"))


def collapse_entries(entries: DataFrame, group, entity="driver_id", pos="pos", carry=("points", "constructor_id")):
    """One row per (group, entity): values of the last listed entry, and standing_pos,
    the 0-based order of first appearance among the group's distinct entities."""
    per = entries.groupBy(*group, entity).agg(
        F.max_by(F.struct(*carry), F.col(pos)).alias("_last"), F.min(pos).alias("_first_pos")
    )
    w = Window.partitionBy(*group).orderBy("_first_pos")
    return per.select(
        *group, entity, *[F.col(f"_last.{c}").alias(c) for c in carry],
        (F.row_number().over(w) - 1).cast("int").alias("standing_pos"),
    )


def current_standings(standings_docs: DataFrame, flat: DataFrame, driver_crosswalk: DataFrame,
                      team_crosswalk: DataFrame) -> DataFrame:
    """Stored-id standings from each series' latest document that has entries.

    Untranslated entries are dropped; a repeated driver keeps its last listed
    points and team and its first position. Columns: series_id, doc_id,
    driver_id, constructor_id, points, standing_pos.
    """
    with_time = flat.join(standings_docs.select("doc_id", "fetched_at"), "doc_id")
    latest = latest_valid_documents(with_time)
    entries = translate_ids(flat.join(latest.select("doc_id"), "doc_id", "left_semi"), driver_crosswalk, team_crosswalk)
    kept = entries.filter(~F.col("rejected"))
    return collapse_entries(kept, ["series_id", "doc_id"]).select(
        "series_id", "doc_id", "driver_id", "constructor_id", "points", "standing_pos"
    )


def display_names(standings: DataFrame, flat: DataFrame, driver_crosswalk: DataFrame) -> DataFrame:
    """Display name per standings driver: stored id -> external id -> full name,
    each miss falling back to the previous id."""
    ext = driver_crosswalk.select(F.col("stored_id").alias("driver_id"), F.col("external_id").alias("_ext"))
    names = flat.groupBy("doc_id", F.col("driver_ext_id").alias("external_id")).agg(
        F.min_by(full_name(F.col("given_name"), F.col("family_name")), F.col("pos")).alias("_name"),
        F.lit(True).alias("_hit"),
    )
    return (
        standings.join(ext, "driver_id", "left")
        .withColumn("external_id", F.coalesce(F.col("_ext"), F.col("driver_id")))
        .join(names, ["doc_id", "external_id"], "left")
        .select("series_id", "driver_id", "external_id",
                F.when(F.col("_hit"), F.col("_name")).otherwise(F.col("external_id")).alias("display_name"))
    )


def dedupe_standings(parsed_requests: DataFrame) -> DataFrame:
    """Per request and driver: last listed points and team, first listed position."""
    valid = parsed_requests.filter(~F.col("error"))
    return collapse_entries(valid, ["request_id"]).select(
        "request_id", "driver_id", "constructor_id", "points", "standing_pos"
    )


def season_standings(results: DataFrame) -> DataFrame:
    """Championship table per series and season from loaded results.

    points summed over race and sprint rows; wins = race rows with position 1;
    rank by points descending then driver_id; constructor_id of the driver's
    last row of the season.
    """
    per = results.groupBy("series_id", "race_year", "driver_id").agg(
        F.sum("points").alias("points"),
        F.count(F.when((F.col("session_type") == "R") & (F.col("position") == 1), 1)).alias("wins"),
        F.count(F.lit(1)).alias("entries"),
        F.max_by("constructor_id", F.struct("race_round", "session_type", "seq")).alias("constructor_id"),
    )
    w = Window.partitionBy("series_id", "race_year").orderBy(F.col("points").desc(), F.col("driver_id").asc_nulls_last())
    return per.select(
        "series_id", "race_year", "driver_id", "constructor_id", "points", "wins", "entries",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def constructor_standings(results: DataFrame) -> DataFrame:
    """Team championship table per series and season from loaded results.

    points summed over the race and sprint rows each team scored; wins = race
    rows with position 1; entries = result rows; rows without a team are left
    out; rank by points descending then constructor_id, as for drivers. The
    aggregate is partial per task before the shuffle, so a team holding a large
    share of all rows still reaches the exchange as one row per task.
    """
    per = results.filter(F.col("constructor_id").isNotNull()).groupBy("series_id", "race_year", "constructor_id").agg(
        F.sum("points").alias("points"),
        F.count(F.when((F.col("session_type") == "R") & (F.col("position") == 1), 1)).alias("wins"),
        F.count(F.lit(1)).alias("entries"),
    )
    w = Window.partitionBy("series_id", "race_year").orderBy(F.col("points").desc_nulls_last(),
                                                             F.col("constructor_id").asc())
    return per.select(
        "series_id", "race_year", "constructor_id", "points", "wins", "entries",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def teammate_battles(results: DataFrame) -> DataFrame:
    """Per driver, team and season: sessions shared with at least one classified
    team-mate, sessions finished ahead of every team-mate, and the share.

    Only race and sprint rows with a driver, a team and a position count. A
    driver is ahead when they hold the team's best position in the session
    alone. The comparison is a rank inside each (session, team) window rather
    than a pairing of drivers, so a team with many entrants costs one sort of
    its rows per session, not a number of pairs.
    """
    session_team = Window.partitionBy("series_id", "race_year", "race_round", "session_type", "constructor_id")
    classified = results.filter(
        F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull() & F.col("position").isNotNull())
    ranked = classified.withColumn("_rank", F.rank().over(session_team.orderBy("position"))).withColumn(
        "_entrants", F.count(F.lit(1)).over(session_team))
    ranked = ranked.withColumn("_at_best", F.count(F.when(F.col("_rank") == 1, 1)).over(session_team))
    shared = ranked.filter(F.col("_entrants") > 1)
    per = shared.groupBy("series_id", "race_year", "constructor_id", "driver_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when((F.col("_rank") == 1) & (F.col("_at_best") == 1), 1)).alias("ahead"),
    )
    return per.withColumn("ahead_share", F.round(F.col("ahead") / F.col("sessions"), 6))
