"""Ingestion jobs over the landed feeds under ``root``.

Each returns a DataFrame. The insert jobs append only absent keys to their
history table, quarantine_events writes the rejected sessions to the quarantine
table, and history_backfill and incremental_history_load write all of them; the
tables live in a warehouse folder, by default a fresh one below the shared
checkpoint folder, and are returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.text import format_lap_time as lap_text
from formcast.operators import ingest, schedule
from formcast.operators.ingest import NATURAL_KEY, SESSION, TABLE_KEYS, History
from formcast.operators.schedule import DEFAULT_AS_OF
from formcast.plans.history import BY_SEASON, incremental_load, load_history, read_history
from formcast.plans.storage import append_absent, new_work_dir, read_table as read_written
from formcast.sources.feeds import Feeds, read_session_feed as read_feed, read_table


def history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, materialize: bool = False) -> History:
    """The load's view of the feeds under ``root``; ``materialize`` checkpoints the
    checked candidates for jobs that read them in several branches."""
    h = History(Feeds.read(spark, root), as_of)
    return h.materialize() if materialize else h


def completed_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return schedule.completed_events(read_table(spark, root, "schedule_feed"), as_of)


def sprint_weekends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return schedule.sprint_weekends(read_table(spark, root, "schedule_feed"), as_of)


def derive_circuits(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return schedule.derive_circuits(read_table(spark, root, "schedule_feed"), as_of)


def location_slug(spark: SparkSession, root: str) -> DataFrame:
    return schedule.location_slugs(read_table(spark, root, "schedule_feed"))


def normalize_feed(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root).normalized.select(
        "source", "seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id",
        "layout", "rejected")


def typed_facts(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root).typed.filter(~F.col("rejected")).select(
        "source", "seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id",
        "grid", "position", "points", "status", "cast_ok")


def _append_table(spark: SparkSession, rows: DataFrame, name: str, key, warehouse: str | None) -> DataFrame:
    """Append the rows of ``rows`` whose key is absent from ``<warehouse>/<name>``; the table as read back."""
    path = f"{(warehouse or new_work_dir(spark, 'history')).rstrip('/')}/{name}"
    append_absent(spark, rows, path, key, name in BY_SEASON)
    return read_written(spark, path, rows.schema)


def _insert(spark: SparkSession, root: str, name: str, as_of, warehouse: str | None,
            materialize: bool = False) -> DataFrame:
    return _append_table(spark, history(spark, root, as_of, materialize).table(name), name, TABLE_KEYS[name],
                         warehouse)


def quarantine_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Write the rejected sessions, with reasons, to the quarantine table; accepted rows stay for the load."""
    return _append_table(spark, history(spark, root, as_of).rejected_sessions, "quarantine", SESSION, warehouse)


def insert_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _insert(spark, root, "results", as_of, warehouse)


FACTS = ["results", "qualifying"]


def store_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> str:
    """Load the results and qualifying tables from the feeds under ``root`` into a fresh warehouse, and return its folder.

    The tables are whole but not in season parts, which only later loads need: their rows are written where they are.
    """
    warehouse = new_work_dir(spark, "history")
    loaded = history(spark, root, as_of, materialize=True)
    for name in FACTS:
        loaded.table(name).write.parquet(f"{warehouse}/{name}")
    return warehouse


def stored_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored results and qualifying tables of ``warehouse``; without one, the feeds under ``root`` are loaded into a fresh one first."""
    warehouse = warehouse or store_facts(spark, root, as_of)
    return tuple(read_history(spark, warehouse, name) for name in FACTS)


def known_facts(spark: SparkSession, root: str, warehouse: str | None = None, as_of=DEFAULT_AS_OF,
                materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Results and qualifying without lap times: the stored tables of ``warehouse``, or what a load of the feeds under ``root`` would store."""
    if warehouse is not None:
        results, qualifying = stored_facts(spark, root, as_of, warehouse)
    else:
        h = History(Feeds.read(spark, root).without_lap_times(), as_of)
        h = h.materialize() if materialize else h
        results, qualifying = h.results, h.qualifying
    return results, qualifying.drop("q1", "q2", "q3")


def scan_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """The stored results table of ``warehouse``; without one, the feeds under ``root`` are loaded into a fresh one first."""
    if warehouse is None:
        warehouse = new_work_dir(spark, "history")
        insert_facts(spark, root, as_of, warehouse)
    return read_history(spark, warehouse, "results")


def insert_quali_facts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _insert(spark, root, "qualifying", as_of, warehouse)


def insert_drivers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _insert(spark, root, "drivers", as_of, warehouse, materialize=True)


def insert_constructors(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _insert(spark, root, "constructors", as_of, warehouse, materialize=True)


def insert_circuits(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _insert(spark, root, "circuits", as_of, warehouse)


def insert_races(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return _insert(spark, root, "races", as_of, warehouse)


DIMENSIONS = ["circuits", "drivers", "constructors", "races"]


def insert_dimensions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Append the absent keys of the four dimension tables (circuits, drivers,
    constructors, races) from one materialized view of the feeds; returns
    table_name and row_count of each table after the load."""
    warehouse = (warehouse or new_work_dir(spark, "history")).rstrip("/")
    h = history(spark, root, as_of, materialize=True)
    counts = []
    for name in DIMENSIONS:
        rows = h.table(name)
        append_absent(spark, rows, f"{warehouse}/{name}", TABLE_KEYS[name], name in BY_SEASON)
        counts.append((name, read_history(spark, warehouse, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def constraint_violations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ingest.history_violations(history(spark, root, as_of, materialize=True))


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    return ingest.distinct_entities(history(spark, root))


def entity_labels(spark: SparkSession, root: str) -> DataFrame:
    return ingest.entity_labels(history(spark, root))


def format_lap_time(spark: SparkSession, root: str) -> DataFrame:
    q = read_table(spark, root, "quali_results")
    return q.select("seq", lap_text(F.col("Q1")).alias("q1_text"), lap_text(F.col("Q2")).alias("q2_text"),
                    lap_text(F.col("Q3")).alias("q3_text"))


def read_session_feed(spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2026, fmt: str = "parquet",
                      out: str | None = None) -> DataFrame:
    """Landed result rows of a range of seasons, from ``<root>/session_results.<fmt>``.

    Years of seasons that cannot be read are written to ``skipped_seasons`` below ``out``, and rows of text formats that do not parse to ``corrupt_rows``.
    """
    skipped: list[int] = []
    rows, corrupt = read_feed(spark, f"{root.rstrip('/')}/session_results.{fmt}", first_year, last_year, fmt, skipped=skipped)
    if skipped or corrupt is not None:
        out = (out or new_work_dir(spark, "session-feed")).rstrip("/")
        spark.createDataFrame([(year,) for year in skipped], "race_year int").write.parquet(f"{out}/skipped_seasons")
    if corrupt is not None:
        corrupt.write.parquet(f"{out}/corrupt_rows")
    return rows


def history_backfill(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load all feeds into the history tables; returns each table's row count."""
    warehouse = warehouse or new_work_dir(spark, "history")
    return load_history(spark, Feeds.read(spark, root), warehouse, as_of)


def incremental_history_load(spark: SparkSession, root: str, cut="2026-01-01 00:00:00", as_of=DEFAULT_AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Load what had landed by ``cut``, then apply the rest; returns the results table, which equals that of one full load."""
    warehouse = warehouse or new_work_dir(spark, "history-incremental")
    incremental_load(spark, Feeds.read(spark, root), warehouse, cut, as_of)
    return read_history(spark, warehouse, "results")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "NATURAL_KEY")]


# Reference SQL (DuckDB, landed tables registered as views under their names),
# with the default as_of of 2026-07-01 00:00:00. NaN is tested through its text
# form, which row-group statistics cannot fold away. HISTORY_SQL_CTES is the shared
# chain from landed rows to the loaded tables; each *_SQL constant states what
# one job returns.

HISTORY_SQL_CTES = """
WITH in_force AS (
  SELECT * EXCLUDE (rn), RoundNumber AS race_round FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, race_year, RoundNumber
                                 ORDER BY landed_at DESC, seq DESC) AS rn
    FROM schedule_feed
    WHERE landed_at <= TIMESTAMP '2026-07-01 00:00:00' AND race_year BETWEEN 2018 AND 2026)
  WHERE rn = 1),
completed AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN EventDate > TIMESTAMP '2026-07-01 00:00:00' THEN 1 ELSE 0 END)
             OVER (PARTITION BY series_id, race_year ORDER BY RoundNumber
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS future_seen
    FROM in_force)
  WHERE future_seen = 0 AND RoundNumber <> 0),
sprint AS (
  SELECT series_id, race_year, race_round,
         race_year >= 2021 AND (coalesce(Session1 = 'Sprint', false) OR coalesce(Session2 = 'Sprint', false)
           OR coalesce(Session3 = 'Sprint', false) OR coalesce(Session4 = 'Sprint', false)
           OR coalesce(Session5 = 'Sprint', false)) AS is_sprint
  FROM in_force),
circuit AS (
  SELECT series_id, race_year, race_round, seq,
         Circuit.circuitId IS NOT NULL AND Circuit.Location.locality IS NOT NULL
           AND Circuit.Location.country IS NOT NULL AS nested,
         CASE WHEN nested THEN Circuit.circuitId
              ELSE replace(replace(lower(Location), ' ', '_'), '-', '_') END AS circuit_id,
         CASE WHEN nested THEN Circuit.Location.locality ELSE Location END AS name,
         CASE WHEN nested THEN Circuit.Location.country ELSE Location END AS location,
         CASE WHEN nested THEN Circuit.Location.country ELSE Country END AS country
  FROM in_force),
feed AS (
  SELECT 'results' AS source, seq, series_id, race_year, race_round, session_type, DriverNumber, DriverId,
         ConstructorId, TeamName, ConstructorName, GridPosition, Position, Points, Status,
         NULL::BIGINT AS Q1, NULL::BIGINT AS Q2, NULL::BIGINT AS Q3
  FROM session_results
  UNION ALL
  SELECT 'qualifying', seq, series_id, race_year, race_round, session_type, DriverNumber, DriverId,
         ConstructorId, TeamName, ConstructorName, NULL::DOUBLE, Position, NULL::DOUBLE, NULL::VARCHAR, Q1, Q2, Q3
  FROM quali_results),
flags AS (
  SELECT *, bool_or(ConstructorId IS NOT NULL) OVER s AS modern,
            bool_or(TeamName IS NOT NULL) OVER s AS has_team_name,
            bool_or(ConstructorName IS NOT NULL) OVER s AS has_constructor_name
  FROM feed WINDOW s AS (PARTITION BY source, series_id, race_year, race_round, session_type)),
normalized AS (
  SELECT *, CASE WHEN modern THEN DriverId ELSE DriverNumber END AS driver_id,
         CASE WHEN modern THEN ConstructorId WHEN has_team_name THEN TeamName ELSE ConstructorName END
           AS constructor_id,
         CASE WHEN modern THEN 'modern' ELSE 'fallback' END AS layout,
         NOT modern AND NOT has_team_name AND NOT has_constructor_name AS rejected,
         CASE WHEN session_type = 'Sprint Shootout' THEN 'SQ' ELSE session_type END AS stored_type
  FROM flags),
candidates AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT n.*, row_number() OVER (PARTITION BY source, series_id, race_year, race_round, stored_type, driver_id
                                   ORDER BY seq) AS rn
    FROM normalized n
    WHERE EXISTS (SELECT 1 FROM completed c WHERE c.series_id = n.series_id AND c.race_year = n.race_year
                                             AND c.race_round = n.race_round))
  WHERE rn = 1),
session_checks AS (
  SELECT source, series_id, race_year, race_round, stored_type AS session_type, count(*) AS rows,
         CASE WHEN bool_or(rejected) THEN 'no_team_columns'
              WHEN bool_or(Position IS NULL OR CAST(Position AS VARCHAR) = 'nan') THEN 'null_position'
              WHEN bool_or(source = 'results' AND (GridPosition IS NULL OR CAST(GridPosition AS VARCHAR) = 'nan')) THEN 'null_grid'
              WHEN bool_or(constructor_id IS NULL) THEN 'missing_team' END AS own_reason
  FROM candidates GROUP BY ALL),
quarantine AS (
  SELECT series_id, race_year, race_round, session_type,
         CASE WHEN own_reason = 'no_team_columns' THEN own_reason
              WHEN weekend_bad AND NOT (source = 'results' AND session_type = 'R') THEN 'race_session_invalid'
              ELSE own_reason END AS reason,
         rows
  FROM (SELECT *, bool_or(source = 'results' AND session_type = 'R' AND own_reason IS NOT NULL
                          AND own_reason <> 'no_team_columns')
                    OVER (PARTITION BY series_id, race_year, race_round) AS weekend_bad
        FROM session_checks)),
rejected AS (SELECT * FROM quarantine WHERE reason IS NOT NULL),
accepted AS (
  SELECT c.*, coalesce(s.is_sprint, false) AS is_sprint FROM candidates c
  LEFT JOIN sprint s ON s.series_id = c.series_id AND s.race_year = c.race_year AND s.race_round = c.race_round
  WHERE NOT EXISTS (SELECT 1 FROM rejected r WHERE r.series_id = c.series_id AND r.race_year = c.race_year
                      AND r.race_round = c.race_round AND r.session_type = c.stored_type)),
results AS (
  SELECT seq, series_id, race_year, race_round, stored_type AS session_type, driver_id, constructor_id,
         CAST(CASE WHEN CAST(GridPosition AS VARCHAR) <> 'nan' THEN GridPosition END AS INTEGER) AS grid,
         CAST(CASE WHEN CAST(Position AS VARCHAR) <> 'nan' THEN Position END AS INTEGER) AS position, Points AS points,
         Status AS status
  FROM accepted
  WHERE source = 'results' AND (stored_type = 'R' OR (stored_type = 'S' AND is_sprint))),
qualifying AS (
  SELECT seq, series_id, race_year, race_round, stored_type AS session_type, driver_id, constructor_id,
         CAST(CASE WHEN CAST(Position AS VARCHAR) <> 'nan' THEN Position END AS INTEGER) AS position, Q1, Q2, Q3
  FROM accepted
  WHERE source = 'qualifying' AND (stored_type = 'Q' OR (stored_type = 'SQ' AND is_sprint))),
race_events AS (
  SELECT c.* FROM completed c
  WHERE NOT EXISTS (SELECT 1 FROM rejected r WHERE r.series_id = c.series_id AND r.race_year = c.race_year
                      AND r.race_round = c.race_round AND r.session_type = 'R'
                      AND r.reason <> 'no_team_columns')),
driver_first AS (
  SELECT DriverId, arg_min(struct_pack(Abbreviation, GivenName, FamilyName, Nationality), seq) AS l
  FROM driver_lookup GROUP BY DriverId),
team_first AS (
  SELECT ConstructorId, arg_min(struct_pack(Name, Nationality), seq) AS l FROM team_lookup GROUP BY ConstructorId)
"""

COMPLETED_EVENTS_SQL = HISTORY_SQL_CTES + """
SELECT series_id, race_year, race_round, EventName AS event_name, EventDate AS event_date, seq FROM completed
"""

SPRINT_WEEKENDS_SQL = HISTORY_SQL_CTES + """
SELECT series_id, race_year, race_round, is_sprint,
       CASE WHEN is_sprint AND race_year < 2023 THEN 'SQ' WHEN is_sprint THEN 'Sprint Shootout' END
         AS sprint_quali_name
FROM sprint
"""

DERIVE_CIRCUITS_SQL = HISTORY_SQL_CTES + """
SELECT series_id, race_year, race_round, circuit_id, name, location, country FROM circuit
"""

LOCATION_SLUG_SQL = """
SELECT DISTINCT Location AS location, replace(replace(lower(Location), ' ', '_'), '-', '_') AS slug
FROM schedule_feed
"""

NORMALIZE_FEED_SQL = HISTORY_SQL_CTES + """
SELECT source, seq, series_id, race_year, race_round, session_type, driver_id, constructor_id, layout, rejected
FROM normalized
"""

TYPED_FACTS_SQL = HISTORY_SQL_CTES + """
SELECT source, seq, series_id, race_year, race_round, stored_type AS session_type, driver_id, constructor_id,
       CAST(CASE WHEN source = 'results' AND NOT (GridPosition IS NULL OR CAST(GridPosition AS VARCHAR) = 'nan')
            THEN GridPosition END AS INTEGER) AS grid,
       CAST(CASE WHEN NOT (Position IS NULL OR CAST(Position AS VARCHAR) = 'nan') THEN Position END AS INTEGER) AS position,
       Points AS points, Status AS status,
       NOT ((source = 'results' AND (GridPosition IS NULL OR CAST(GridPosition AS VARCHAR) = 'nan'))
            OR Position IS NULL OR CAST(Position AS VARCHAR) = 'nan') AS cast_ok
FROM normalized WHERE NOT rejected
"""

QUARANTINE_EVENTS_SQL = HISTORY_SQL_CTES + """
SELECT series_id, race_year, race_round, session_type, reason, rows FROM rejected
"""

INSERT_FACTS_SQL = HISTORY_SQL_CTES + "SELECT * FROM results"

SCAN_HISTORY_SQL = INSERT_FACTS_SQL

INSERT_QUALI_FACTS_SQL = HISTORY_SQL_CTES + """
SELECT seq, series_id, race_year, race_round, session_type, driver_id, constructor_id, position,
       {q1} AS q1, {q2} AS q2, {q3} AS q3
FROM qualifying
""".format(**{
    q: (f"CASE WHEN {q.upper()} IS NULL THEN NULL "
        f"WHEN {q.upper()} % 1000000 = 0 THEN printf('%d:%02d:%02d', {q.upper()} // 3600000000, "
        f"({q.upper()} // 60000000) % 60, ({q.upper()} // 1000000) % 60) "
        f"ELSE printf('%d:%02d:%02d.%06d', {q.upper()} // 3600000000, ({q.upper()} // 60000000) % 60, "
        f"({q.upper()} // 1000000) % 60, {q.upper()} % 1000000) END")
    for q in ("q1", "q2", "q3")
})

FORMAT_LAP_TIME_SQL = """
SELECT seq, {q1} AS q1_text, {q2} AS q2_text, {q3} AS q3_text FROM quali_results
""".format(**{
    q: (f"CASE WHEN {q.upper()} IS NULL THEN NULL "
        f"WHEN {q.upper()} % 1000000 = 0 THEN printf('%d:%02d:%02d', {q.upper()} // 3600000000, "
        f"({q.upper()} // 60000000) % 60, ({q.upper()} // 1000000) % 60) "
        f"ELSE printf('%d:%02d:%02d.%06d', {q.upper()} // 3600000000, ({q.upper()} // 60000000) % 60, "
        f"({q.upper()} // 1000000) % 60, {q.upper()} % 1000000) END")
    for q in ("q1", "q2", "q3")
})

INSERT_RACES_SQL = HISTORY_SQL_CTES + """
SELECT e.series_id, e.race_year, e.race_round, c.circuit_id, e.EventName AS name, e.EventDate AS date
FROM race_events e JOIN circuit c USING (series_id, race_year, race_round)
"""

INSERT_CIRCUITS_SQL = HISTORY_SQL_CTES + """
SELECT circuit_id, f.name, f.location, f.country FROM (
  SELECT circuit_id, arg_min(struct_pack(name, location, country), seq) AS f
  FROM circuit c
  WHERE EXISTS (SELECT 1 FROM race_events e WHERE e.series_id = c.series_id AND e.race_year = c.race_year
                  AND e.race_round = c.race_round)
  GROUP BY circuit_id)
"""

INSERT_DRIVERS_SQL = HISTORY_SQL_CTES + """
SELECT i.driver_id,
       CASE WHEN l IS NOT NULL THEN l.Abbreviation ELSE i.driver_id END AS code,
       CASE WHEN l IS NOT NULL THEN l.GivenName ELSE 'Driver_' || i.driver_id END AS given_name,
       CASE WHEN l IS NOT NULL THEN l.FamilyName ELSE '' END AS family_name,
       CASE WHEN l IS NOT NULL THEN l.Nationality ELSE '' END AS nationality
FROM (SELECT driver_id FROM results UNION SELECT driver_id FROM qualifying) i
LEFT JOIN driver_first d ON d.DriverId = i.driver_id
WHERE i.driver_id IS NOT NULL
"""

INSERT_CONSTRUCTORS_SQL = HISTORY_SQL_CTES + """
SELECT i.constructor_id,
       CASE WHEN l IS NOT NULL THEN l.Name ELSE i.constructor_id END AS name,
       CASE WHEN l IS NOT NULL THEN l.Nationality ELSE '' END AS nationality
FROM (SELECT constructor_id FROM results UNION SELECT constructor_id FROM qualifying) i
LEFT JOIN team_first t ON t.ConstructorId = i.constructor_id
WHERE i.constructor_id IS NOT NULL
"""

DISTINCT_ENTITIES_SQL = HISTORY_SQL_CTES + """
SELECT 'driver' AS kind, e.entity_id, e.first_seq, d.DriverId IS NOT NULL AS from_lookup,
       CASE WHEN d.DriverId IS NOT NULL THEN concat_ws(' ', d.l.GivenName, d.l.FamilyName)
            ELSE 'Driver_' || e.entity_id END AS label
FROM (SELECT driver_id AS entity_id, min(seq) AS first_seq FROM normalized
      WHERE NOT rejected AND driver_id IS NOT NULL GROUP BY 1) e
LEFT JOIN driver_first d ON d.DriverId = e.entity_id
UNION ALL
SELECT 'team', e.entity_id, e.first_seq, t.ConstructorId IS NOT NULL,
       CASE WHEN t.ConstructorId IS NOT NULL THEN t.l.Name ELSE e.entity_id END
FROM (SELECT constructor_id AS entity_id, min(seq) AS first_seq FROM normalized
      WHERE NOT rejected AND constructor_id IS NOT NULL GROUP BY 1) e
LEFT JOIN team_first t ON t.ConstructorId = e.entity_id
"""

ENTITY_LABELS_SQL = HISTORY_SQL_CTES + """
SELECT DISTINCT 'driver' AS kind, driver_id AS entity_id, driver_id AS code, 'Driver_' || driver_id AS given_name,
       '' AS family_name, NULL AS name, '' AS nationality, 'Driver_' || driver_id || ' ' AS full_name
FROM normalized WHERE layout = 'fallback' AND NOT rejected AND driver_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'team', constructor_id, NULL, NULL, NULL, constructor_id, '', constructor_id
FROM normalized WHERE layout = 'fallback' AND NOT rejected AND constructor_id IS NOT NULL
"""

READ_SESSION_FEED_SQL = """
SELECT seq, series_id, race_year, race_round, session_type, DriverNumber, DriverId, ConstructorId, TeamName,
       ConstructorName,
       CASE WHEN CAST(GridPosition AS VARCHAR) = 'nan' THEN NULL ELSE GridPosition END AS GridPosition,
       CASE WHEN CAST(Position AS VARCHAR) = 'nan' THEN NULL ELSE Position END AS Position,
       CASE WHEN CAST(Points AS VARCHAR) = 'nan' THEN NULL ELSE Points END AS Points,
       Status, landed_at
FROM session_results WHERE race_year BETWEEN 2018 AND 2026
"""

CONSTRAINT_VIOLATIONS_SQL = HISTORY_SQL_CTES + """,
all_candidates AS (
  SELECT c.*, coalesce(s.is_sprint, false) AS is_sprint FROM candidates c
  LEFT JOIN sprint s ON s.series_id = c.series_id AND s.race_year = c.race_year AND s.race_round = c.race_round),
t_results AS (
  SELECT seq, series_id, race_year, race_round, stored_type AS session_type, driver_id, constructor_id,
         CAST(CASE WHEN CAST(GridPosition AS VARCHAR) <> 'nan' THEN GridPosition END AS INTEGER) AS grid,
         Points AS points
  FROM all_candidates WHERE source = 'results' AND (stored_type = 'R' OR (stored_type = 'S' AND is_sprint))),
t_qualifying AS (
  SELECT seq, series_id, race_year, race_round, stored_type AS session_type, driver_id, constructor_id,
         CAST(CASE WHEN CAST(Position AS VARCHAR) <> 'nan' THEN Position END AS INTEGER) AS position
  FROM all_candidates WHERE source = 'qualifying' AND (stored_type = 'Q' OR (stored_type = 'SQ' AND is_sprint))),
t_races AS (
  SELECT e.series_id, e.race_year, e.race_round, c.circuit_id, e.EventName AS name, e.EventDate AS date, e.seq
  FROM completed e JOIN circuit c USING (series_id, race_year, race_round)),
t_circuits AS (
  SELECT circuit_id, f.name FROM (
    SELECT c.circuit_id, arg_min(struct_pack(c.name), c.seq) AS f FROM circuit c
    WHERE EXISTS (SELECT 1 FROM completed e WHERE e.series_id = c.series_id AND e.race_year = c.race_year
                    AND e.race_round = c.race_round)
    GROUP BY c.circuit_id)),
t_drivers AS (
  SELECT DISTINCT driver_id FROM (SELECT driver_id FROM t_results UNION ALL SELECT driver_id FROM t_qualifying)
  WHERE driver_id IS NOT NULL),
t_constructors AS (
  SELECT i.constructor_id, CASE WHEN t.l IS NOT NULL THEN t.l.Name ELSE i.constructor_id END AS name
  FROM (SELECT DISTINCT constructor_id FROM (SELECT constructor_id FROM t_results
                                             UNION ALL SELECT constructor_id FROM t_qualifying)
        WHERE constructor_id IS NOT NULL) i
  LEFT JOIN team_first t ON t.ConstructorId = i.constructor_id),
result_keys AS (
  SELECT *, concat_ws('|', series_id, race_year, race_round, session_type, driver_id) AS row_key FROM t_results),
quali_keys AS (
  SELECT *, concat_ws('|', series_id, race_year, race_round, session_type, driver_id) AS row_key FROM t_qualifying),
race_keys AS (SELECT *, concat_ws('|', series_id, race_year, race_round) AS row_key FROM t_races)
"""

CONSTRAINT_VIOLATIONS_SQL += """
SELECT 'results' AS table_name, 'not_null' AS rule, col AS column_name, row_key, seq FROM (
  SELECT row_key, seq, unnest([
    CASE WHEN driver_id IS NULL THEN 'driver_id' END,
    CASE WHEN constructor_id IS NULL THEN 'constructor_id' END,
    CASE WHEN grid IS NULL THEN 'grid' END,
    CASE WHEN points IS NULL OR CAST(points AS VARCHAR) = 'nan' THEN 'points' END]) AS col
  FROM result_keys) WHERE col IS NOT NULL
UNION ALL
SELECT 'qualifying', 'not_null', col, row_key, seq FROM (
  SELECT row_key, seq, unnest([
    CASE WHEN driver_id IS NULL THEN 'driver_id' END,
    CASE WHEN constructor_id IS NULL THEN 'constructor_id' END,
    CASE WHEN position IS NULL THEN 'position' END]) AS col
  FROM quali_keys) WHERE col IS NOT NULL
UNION ALL
SELECT 'races', 'not_null', 'circuit_id', row_key, NULL FROM race_keys WHERE circuit_id IS NULL
UNION ALL
SELECT 'circuits', 'not_null', 'name', circuit_id, NULL FROM t_circuits WHERE name IS NULL
UNION ALL
SELECT 'constructors', 'unique', 'name', c.constructor_id, NULL FROM t_constructors c
JOIN (SELECT name, min(constructor_id) AS first_id FROM t_constructors GROUP BY name) f
  ON f.name = c.name AND c.constructor_id <> f.first_id
UNION ALL
SELECT 'results', 'foreign_key', 'driver_id', row_key, seq FROM result_keys r
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM t_drivers)
UNION ALL
SELECT 'results', 'foreign_key', 'constructor_id', row_key, seq FROM result_keys r
WHERE constructor_id IS NOT NULL AND constructor_id NOT IN (SELECT constructor_id FROM t_constructors)
UNION ALL
SELECT 'results', 'foreign_key', 'series_id,race_year,race_round', row_key, seq FROM result_keys r
WHERE NOT EXISTS (SELECT 1 FROM t_races x WHERE x.series_id = r.series_id AND x.race_year = r.race_year
                    AND x.race_round = r.race_round)
UNION ALL
SELECT 'qualifying', 'foreign_key', 'series_id,race_year,race_round', row_key, seq FROM quali_keys r
WHERE NOT EXISTS (SELECT 1 FROM t_races x WHERE x.series_id = r.series_id AND x.race_year = r.race_year
                    AND x.race_round = r.race_round)
UNION ALL
SELECT 'races', 'foreign_key', 'circuit_id', row_key, NULL FROM race_keys
WHERE circuit_id IS NOT NULL AND circuit_id NOT IN (SELECT circuit_id FROM t_circuits)
"""
