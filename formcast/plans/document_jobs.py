"""Jobs over fetched documents: standings, schedules and what-if requests, and
the driver profiles built from them and the loaded history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.operators import profiles as px
from formcast.operators import standings as sx
from formcast.operators.matching import match_drivers
from formcast.operators.schedule import DEFAULT_AS_OF
from formcast.plans.feature_jobs import FEATURE_SQL_CTES
from formcast.plans.ingest_jobs import known_facts
from formcast.plans.storage import new_work_dir, stored
from formcast.session import as_timestamp_text, year_of
from formcast.sources import documents as docs
from formcast.sources.feeds import read_table


def flatten_standings(spark: SparkSession, root: str) -> DataFrame:
    return docs.flatten_standings(read_table(spark, root, "standings_docs"))


def flatten_schedule(spark: SparkSession, root: str) -> DataFrame:
    return docs.flatten_schedule(read_table(spark, root, "schedule_docs"))


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    return docs.parse_requests(read_table(spark, root, "forecast_requests"))


def remaining_races_of(schedule_docs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Races after as_of in each series' latest usable schedule document for as_of's season.

    The latest document is the greatest (fetched_at, doc_id) fetched at or
    before as_of among documents that give rows.
    """
    cut = F.lit(as_timestamp_text(as_of)).cast("timestamp_ntz")
    flat = docs.flatten_schedule(
        schedule_docs.filter((F.col("season") == year_of(as_of)) & (F.col("fetched_at") <= cut))
    )
    with_time = flat.join(schedule_docs.select("doc_id", "fetched_at"), "doc_id")
    latest = sx.latest_valid_documents(with_time, group=("series_id", "season"))
    return flat.join(latest.select("doc_id"), "doc_id", "left_semi").filter(
        F.col("race_date") > F.lit(as_timestamp_text(as_of)[:10]).cast("date")
    ).select("series_id", "season", "doc_id", "race_idx", "round", "race_name", "race_date", "has_sprint")


def remaining_races(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return remaining_races_of(read_table(spark, root, "schedule_docs"), as_of)


def sessions_of_races(races: DataFrame, group=("series_id", "season")) -> DataFrame:
    """A race with a round gives (round, 'R'), plus (round, 'S') on a sprint weekend,
    numbered from 0 per group in (round, session_type, race_idx) order."""
    rows = races.filter(F.col("round").isNotNull()).select(
        *group, F.col("round").alias("race_round"), "race_idx",
        F.explode(F.when(F.col("has_sprint"), F.array(F.lit("R"), F.lit("S"))).otherwise(F.array(F.lit("R"))))
        .alias("session_type"),
    )
    w = Window.partitionBy(*group).orderBy("race_round", "session_type", "race_idx")
    return rows.withColumn("event_idx", (F.row_number().over(w) - 1).cast("int")).drop("race_idx")


def expand_sessions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sessions_of_races(remaining_races(spark, root, as_of))


def translate_ids(spark: SparkSession, root: str) -> DataFrame:
    flat = flatten_standings(spark, root)
    return sx.translate_ids(
        flat, read_table(spark, root, "driver_crosswalk"), read_table(spark, root, "team_crosswalk")
    ).select("doc_id", "pos", "driver_id", "constructor_id", "points", "rejected", "reason")


def _current(spark, root):
    standings_docs = read_table(spark, root, "standings_docs")
    flat = docs.flatten_standings(standings_docs)
    cur = sx.current_standings(standings_docs, flat, read_table(spark, root, "driver_crosswalk"),
                               read_table(spark, root, "team_crosswalk"))
    return cur, flat


def current_standings(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root)[0]


def match_driver_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match drivers of the live standings that the crosswalk lacks with stored drivers, by series and name.

    Proposed entries are written below ``out`` in the columns of the crosswalk, to be added to it; returned is every driver with its status.
    """
    entries = docs.flatten_standings(read_table(spark, root, "standings_docs"))
    matched = stored(match_drivers(entries, read_table(spark, root, "driver_lookup"), read_table(spark, root, "driver_crosswalk")), "matched-drivers")
    path = f"{(out or new_work_dir(spark, 'crosswalk')).rstrip('/')}/driver_crosswalk_addition"
    matched.where("status = 'proposed'").select("external_id", "stored_id").write.parquet(path)
    return matched


def display_names(spark: SparkSession, root: str) -> DataFrame:
    cur, flat = _current(spark, root)
    return sx.display_names(cur, flat, read_table(spark, root, "driver_crosswalk"))


def dedupe_standings(spark: SparkSession, root: str) -> DataFrame:
    return sx.dedupe_standings(parse_requests(spark, root))


def _stats(spark, root, warehouse) -> px.HistoryStats:
    return px.HistoryStats(*known_facts(spark, root, warehouse))


def resolve_roster(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return px.resolve_roster(current_standings(spark, root), _stats(spark, root, warehouse)).select(
        "series_id", "driver_id", "live_team", "historical_team", "team_id")


def _raw_profiles(spark, root, warehouse):
    stats = _stats(spark, root, warehouse)
    roster = px.resolve_roster(current_standings(spark, root), stats)
    return stats.raw_profiles(roster)


def cold_start_defaults(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    raw = _raw_profiles(spark, root, warehouse)
    return px.fill_cold_start(raw.withColumn("filled", px.filled_fields(raw))).select(
        "series_id", "driver_id", *px.PROFILE_FIELDS, "filled")


def driver_profiles(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return px.fill_cold_start(_raw_profiles(spark, root, warehouse)).select(
        "series_id", "driver_id", "team_id", F.col("points").alias("base_points"), "standing_pos",
        *px.PROFILE_FIELDS)


# Reference SQL (DuckDB) for the document jobs, as_of 2026-07-01. A document
# counts only when it is valid JSON; entries are addressed by index.

DOCUMENT_SQL_CTES = """
WITH standing_lists AS (
  SELECT doc_id, series_id, fetched_at,
         json_extract(body, '$.MRData.StandingsTable.StandingsLists[0].DriverStandings') AS ds
  FROM standings_docs WHERE json_valid(body)),
standing_entries AS (
  SELECT doc_id, series_id, fetched_at, pos, json_extract(ds, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(ds) AS BIGINT))) AS pos FROM standing_lists WHERE json_type(ds) = 'ARRAY')),
flat_standings AS (
  SELECT doc_id, series_id, fetched_at, CAST(pos AS INTEGER) AS pos,
         json_extract_string(e, '$.Driver.driverId') AS driver_ext_id,
         json_extract_string(e, '$.Driver.givenName') AS given_name,
         json_extract_string(e, '$.Driver.familyName') AS family_name,
         json_extract_string(e, '$.Constructors[0].constructorId') AS constructor_ext_id,
         TRY_CAST(json_extract_string(e, '$.points') AS DOUBLE) AS points
  FROM standing_entries),
translated AS (
  SELECT f.*, d.stored_id AS d_id, t.stored_id AS t_id,
         CASE WHEN d.stored_id IS NULL THEN 'unmapped_driver' WHEN t.stored_id IS NULL THEN 'unmapped_team' END
           AS reason
  FROM flat_standings f
  LEFT JOIN driver_crosswalk d ON d.external_id = f.driver_ext_id
  LEFT JOIN team_crosswalk t ON t.external_id = f.constructor_ext_id),
latest_standings AS (
  SELECT series_id, arg_max(doc_id, struct_pack(fetched_at, doc_id)) AS doc_id
  FROM (SELECT DISTINCT series_id, doc_id, fetched_at FROM flat_standings) GROUP BY series_id),
current AS (
  SELECT series_id, doc_id, driver_id, constructor_id, points,
         CAST(row_number() OVER (PARTITION BY series_id ORDER BY first_pos) - 1 AS INTEGER) AS standing_pos
  FROM (SELECT series_id, doc_id, d_id AS driver_id, arg_max(t_id, pos) AS constructor_id,
               arg_max(points, pos) AS points, min(pos) AS first_pos
        FROM translated WHERE reason IS NULL AND doc_id IN (SELECT doc_id FROM latest_standings)
        GROUP BY ALL)),
schedule_lists AS (
  SELECT doc_id, series_id, season, fetched_at, json_extract(body, '$.MRData.RaceTable.Races') AS races
  FROM schedule_docs WHERE json_valid(body)),
schedule_entries AS (
  SELECT doc_id, series_id, season, fetched_at, race_idx, json_extract(races, '$[' || race_idx || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(races) AS BIGINT))) AS race_idx FROM schedule_lists
        WHERE json_type(races) = 'ARRAY')),
flat_schedule AS (
  SELECT doc_id, series_id, season, fetched_at, CAST(race_idx AS INTEGER) AS race_idx,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.round'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(r, '$.round') AS INTEGER) END AS round,
         json_extract_string(r, '$.raceName') AS race_name,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(r, '$.date') AS DATE) END AS race_date,
         json_extract_string(r, '$.Circuit.circuitId') AS circuit_id,
         json_extract_string(r, '$.Circuit.circuitName') AS circuit_name,
         coalesce(json_type(r, '$.Sprint') = 'OBJECT', false) AS has_sprint,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.Sprint.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(r, '$.Sprint.date') AS DATE) END AS sprint_date
  FROM schedule_entries),
latest_schedule AS (
  SELECT series_id, season, arg_max(doc_id, struct_pack(fetched_at, doc_id)) AS doc_id
  FROM (SELECT DISTINCT series_id, season, doc_id, fetched_at FROM flat_schedule
        WHERE season = 2026 AND fetched_at <= TIMESTAMP '2026-07-01 00:00:00')
  GROUP BY ALL),
remaining AS (
  SELECT series_id, season, doc_id, race_idx, round, race_name, race_date, has_sprint FROM flat_schedule
  WHERE doc_id IN (SELECT doc_id FROM latest_schedule) AND race_date > DATE '2026-07-01'),
request_docs AS (
  SELECT request_id, series_id, body, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.currentStandings') END AS cs,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.remainingRaces') END AS rr
  FROM forecast_requests),
request_races AS (
  SELECT request_id, series_id, CAST(race_idx AS INTEGER) AS race_idx, json_extract(rr, '$[' || race_idx || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(rr) AS BIGINT))) AS race_idx FROM request_docs
        WHERE json_type(rr) = 'ARRAY')),
request_counts AS (
  SELECT request_id,
         count(*) FILTER (WHERE json_type(r, '$.round') NOT IN ('NULL')) AS with_round,
         count(*) FILTER (WHERE json_type(r, '$.round') NOT IN ('NULL')
                            AND json_type(r, '$.Sprint') NOT IN ('NULL')) AS with_sprint
  FROM request_races GROUP BY request_id),
request_status AS (
  SELECT d.*, coalesce(c.with_round, 0) AS with_round, coalesce(c.with_sprint, 0) AS with_sprint,
         CASE WHEN NOT ok THEN 'invalid_json'
              WHEN cs IS NULL OR rr IS NULL OR json_type(cs) = 'NULL' OR json_type(rr) = 'NULL' THEN 'missing_keys'
              WHEN json_array_length(cs) = 0 THEN 'empty_standings'
              WHEN coalesce(c.with_round, 0) = 0 THEN 'no_remaining_races' END AS message
  FROM request_docs d LEFT JOIN request_counts c USING (request_id)),
request_entries AS (
  SELECT request_id, series_id, CAST(pos AS INTEGER) AS pos,
         json_extract_string(cs, '$[' || pos || '].driver.driverId') AS driver_id,
         json_extract_string(cs, '$[' || pos || '].constructor.constructorId') AS constructor_id,
         TRY_CAST(json_extract_string(cs, '$[' || pos || '].points') AS DOUBLE) AS points,
         CAST(with_round + with_sprint AS INTEGER) AS n_sessions
  FROM (SELECT *, unnest(range(CAST(json_array_length(cs) AS BIGINT))) AS pos FROM request_status WHERE message IS NULL))
"""

FLATTEN_STANDINGS_SQL = DOCUMENT_SQL_CTES + """
SELECT doc_id, series_id, pos, driver_ext_id, given_name, family_name, constructor_ext_id, points
FROM flat_standings
"""

FLATTEN_SCHEDULE_SQL = DOCUMENT_SQL_CTES + """
SELECT doc_id, series_id, season, race_idx, round, race_name, race_date, circuit_id, circuit_name, has_sprint,
       sprint_date
FROM flat_schedule
"""

PARSE_REQUESTS_SQL = DOCUMENT_SQL_CTES + """
SELECT request_id, series_id, false AS error, NULL AS message, pos, driver_id, constructor_id, points, n_sessions
FROM request_entries
UNION ALL
SELECT request_id, series_id, true, message, NULL, NULL, NULL, NULL, NULL FROM request_status
WHERE message IS NOT NULL
"""

REMAINING_RACES_SQL = DOCUMENT_SQL_CTES + "SELECT * FROM remaining"

EXPAND_SESSIONS_SQL = DOCUMENT_SQL_CTES + """
SELECT series_id, season, race_round, session_type,
       CAST(row_number() OVER (PARTITION BY series_id, season ORDER BY race_round, session_type, race_idx) - 1
            AS INTEGER) AS event_idx
FROM (SELECT series_id, season, round AS race_round, race_idx, 'R' AS session_type FROM remaining
      WHERE round IS NOT NULL
      UNION ALL
      SELECT series_id, season, round, race_idx, 'S' FROM remaining WHERE round IS NOT NULL AND has_sprint)
"""

TRANSLATE_IDS_SQL = DOCUMENT_SQL_CTES + """
SELECT doc_id, pos, CASE WHEN reason IS NULL THEN d_id END AS driver_id,
       CASE WHEN reason IS NULL THEN t_id END AS constructor_id, points, reason IS NOT NULL AS rejected, reason
FROM translated
"""

CURRENT_STANDINGS_SQL = DOCUMENT_SQL_CTES + "SELECT * FROM current"

DISPLAY_NAMES_SQL = DOCUMENT_SQL_CTES + """
SELECT c.series_id, c.driver_id, coalesce(x.external_id, c.driver_id) AS external_id,
       CASE WHEN n.name_found THEN n.display_name ELSE coalesce(x.external_id, c.driver_id) END AS display_name
FROM current c
LEFT JOIN driver_crosswalk x ON x.stored_id = c.driver_id
LEFT JOIN (SELECT doc_id, driver_ext_id, arg_min(concat_ws(' ', given_name, family_name), pos) AS display_name,
                  true AS name_found
           FROM flat_standings GROUP BY ALL) n
  ON n.doc_id = c.doc_id AND n.driver_ext_id = coalesce(x.external_id, c.driver_id)
"""

DEDUPE_STANDINGS_SQL = DOCUMENT_SQL_CTES + """
SELECT request_id, driver_id, constructor_id, points,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY first_pos) - 1 AS INTEGER) AS standing_pos
FROM (SELECT request_id, driver_id, arg_max(constructor_id, pos) AS constructor_id, arg_max(points, pos) AS points,
             min(pos) AS first_pos
      FROM request_entries GROUP BY ALL)
"""

PROFILE_SQL_CTES = FEATURE_SQL_CTES + ",\n" + DOCUMENT_SQL_CTES.replace("WITH ", "", 1) + """,
driver_latest AS (SELECT series_id, driver_id, avg(points) AS driver_form FROM recent WHERE back <= 5 GROUP BY ALL),
team_latest AS (
  SELECT series_id, constructor_id AS team_id, avg(team_points) AS team_form FROM team_recent WHERE back <= 5
  GROUP BY ALL),
quali_stats AS (
  SELECT series_id, driver_id, avg(quali_position_filled) AS q_proxy, stddev_samp(quali_position_filled) AS q_stdev
  FROM recent WHERE back <= 10 GROUP BY ALL),
dnf_stats AS (SELECT series_id, driver_id, avg(1 - finished) AS dnf_rate FROM filled GROUP BY ALL),
last_team AS (
  SELECT series_id, driver_id,
         arg_max(constructor_id, struct_pack(race_year, race_round, session_type, seq)) AS historical_team
  FROM results WHERE constructor_id IS NOT NULL GROUP BY ALL),
roster AS (
  SELECT c.*, l.historical_team, coalesce(c.constructor_id, l.historical_team) AS team_id
  FROM current c LEFT JOIN last_team l USING (series_id, driver_id)),
raw_profiles AS (
  SELECT r.series_id, r.driver_id, r.team_id, r.points AS base_points, r.standing_pos,
         dl.driver_form, tl.team_form, q.q_proxy, q.q_stdev, d.dnf_rate
  FROM roster r
  LEFT JOIN driver_latest dl USING (series_id, driver_id)
  LEFT JOIN team_latest tl ON tl.series_id = r.series_id AND tl.team_id = r.team_id
  LEFT JOIN quali_stats q USING (series_id, driver_id)
  LEFT JOIN dnf_stats d USING (series_id, driver_id))
"""

RESOLVE_ROSTER_SQL = PROFILE_SQL_CTES + """
SELECT series_id, driver_id, constructor_id AS live_team, historical_team, team_id FROM roster
"""

COLD_START_DEFAULTS_SQL = PROFILE_SQL_CTES + """
SELECT series_id, driver_id, coalesce(driver_form, 0) AS driver_form, coalesce(team_form, 0) AS team_form,
       coalesce(q_proxy, 10.0) AS q_proxy, coalesce(q_stdev, 3.0) AS q_stdev, coalesce(dnf_rate, 0.05) AS dnf_rate,
       concat_ws(',', CASE WHEN driver_form IS NULL THEN 'driver_form' END,
                      CASE WHEN team_form IS NULL THEN 'team_form' END,
                      CASE WHEN q_proxy IS NULL THEN 'q_proxy' END,
                      CASE WHEN q_stdev IS NULL THEN 'q_stdev' END,
                      CASE WHEN dnf_rate IS NULL THEN 'dnf_rate' END) AS filled
FROM raw_profiles
"""

DRIVER_PROFILES_SQL = PROFILE_SQL_CTES + """
SELECT series_id, driver_id, team_id, base_points, standing_pos, coalesce(driver_form, 0) AS driver_form,
       coalesce(team_form, 0) AS team_form, coalesce(q_proxy, 10.0) AS q_proxy, coalesce(q_stdev, 3.0) AS q_stdev,
       coalesce(dnf_rate, 0.05) AS dnf_rate
FROM raw_profiles
"""
