"""Feature and history-statistics jobs over loaded results.

With a ``warehouse``, jobs read its stored history tables; without one they work out from the feeds under ``root`` what a load would store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators import features as fx
from formcast.operators import profiles as px
from formcast.operators import standings as sx
from formcast.operators.ingest import NATURAL_KEY
from formcast.operators.schedule import DEFAULT_AS_OF
from formcast.plans.history import load_history, read_history, update_history
from formcast.plans.ingest_jobs import HISTORY_SQL_CTES, known_facts
from formcast.plans.storage import SERIES_PARTS, new_work_dir, read_table, replace_seasons
from formcast.session import as_timestamp_text
from formcast.sources.feeds import Feeds


def align_quali_sessions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.align_quali_sessions(known_facts(spark, root, warehouse, materialize=False)[1])


def results_with_quali(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.results_with_quali(*known_facts(spark, root, warehouse))


def dnf_flag(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    results, _ = known_facts(spark, root, warehouse, materialize=False)
    return fx.with_dnf(results).select(*NATURAL_KEY, "status", "dnf")


def quali_fallback(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    rows = fx.with_quali_fallback(fx.results_with_quali(*known_facts(spark, root, warehouse)))
    return rows.select(*NATURAL_KEY, "grid", "quali_position", "quali_position_filled")


def team_round_points(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.team_round_points(known_facts(spark, root, warehouse)[0])


def driver_form_lagged(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.driver_form_lagged(known_facts(spark, root, warehouse)[0]).select(*NATURAL_KEY, "driver_form")


def team_form_lagged(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    trp = fx.team_round_points(known_facts(spark, root, warehouse)[0])
    return fx.team_form_lagged(trp).select(*fx.TEAM_WEEKEND, "team_form")


def driver_form_lagged_global(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.driver_form_lagged_global(known_facts(spark, root, warehouse)[0]).select(*NATURAL_KEY, "lag", "driver_form_global")


def team_form_lagged_global(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    trp = fx.team_round_points(known_facts(spark, root, warehouse)[0])
    return fx.team_form_lagged_global(trp).select(*fx.TEAM_WEEKEND, "lag", "team_form_global")


def driver_form_latest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.driver_form_latest(known_facts(spark, root, warehouse)[0])


def team_form_latest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.team_form_latest(fx.team_round_points(known_facts(spark, root, warehouse)[0]))


def quali_profile(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.quali_profile(fx.with_quali_fallback(fx.results_with_quali(*known_facts(spark, root, warehouse))))


def chronological_order(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.chronological_order(known_facts(spark, root, warehouse)[0])


def feature_table(spark: SparkSession, root: str, scope: str = "entity", out: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Write the full feature table (Parquet, partitioned by race_year) and return it as read back."""
    path = f"{(out or new_work_dir(spark, 'features')).rstrip('/')}/features"
    table = fx.feature_table(*known_facts(spark, root, warehouse), scope=scope)
    table.write.partitionBy("race_year").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def update_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bring the feature table under ``warehouse`` up to date from the stored results and qualifying tables, and return it.

    Form reaches across seasons, so all seasons of a part of the series are computed anew when a load since the last update may have
    changed one. The loads seen are noted last, so a stopped update is done again.
    """
    warehouse = warehouse.rstrip("/")
    noted = T.StructType([T.StructField("number", T.IntegerType())])
    seen = read_table(spark, f"{warehouse}/features_seen", noted)
    last = 0 if seen is None else seen.agg(F.max("number")).first()[0] or 0
    loads = read_history(spark, warehouse, "loads").where(F.col("number") > last).collect()
    parts = list(range(SERIES_PARTS)) if any(r.series_parts is None for r in loads) else sorted({part for r in loads for part in r.series_parts})
    table = fx.feature_table(*(read_history(spark, warehouse, name, parts) for name in ("results", "qualifying")))
    if loads:
        replace_seasons(spark, table, f"{warehouse}/features", lambda year, part: part in parts)
        spark.createDataFrame([(max(r.number for r in loads),)], noted).write.mode("append").parquet(f"{warehouse}/features_seen")
    written = read_table(spark, f"{warehouse}/features", table.schema)
    return spark.createDataFrame([], table.schema) if written is None else written


def refresh_feature_table(spark: SparkSession, root: str, cut="2026-01-01 00:00:00", as_of=DEFAULT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Load what had landed by ``cut`` and write its features, apply the rest, and bring the features up to date."""
    warehouse = warehouse or new_work_dir(spark, "history-features")
    feeds = Feeds.read(spark, root)
    if read_history(spark, warehouse, "loads").isEmpty():
        load_history(spark, feeds.landed_by(as_timestamp_text(cut)), warehouse, cut)
        update_features(spark, warehouse)
    update_history(spark, feeds, warehouse, as_of)
    return update_features(spark, warehouse)


def training_frame(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fx.training_frame(fx.feature_table(*known_facts(spark, root, warehouse)))


def latest_team(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return px.latest_team(known_facts(spark, root, warehouse)[0])


def dnf_rate(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return px.dnf_rate(known_facts(spark, root, warehouse)[0])


def points_stddev(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return px.points_stddev(known_facts(spark, root, warehouse)[0])


def season_standings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return sx.season_standings(known_facts(spark, root, warehouse, as_of)[0])


def constructor_standings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Team championship table per series and season from the loaded results."""
    return sx.constructor_standings(known_facts(spark, root, warehouse, as_of, materialize=False)[0])


def teammate_battles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """How often each driver finished ahead of all team-mates, per team and season."""
    return sx.teammate_battles(known_facts(spark, root, warehouse, as_of, materialize=False)[0])




# Reference SQL (DuckDB) over the loaded results, built on the ingestion chain.

FEATURE_SQL_CTES = HISTORY_SQL_CTES + """,
aligned AS (
  SELECT series_id, race_year, race_round, CASE WHEN session_type = 'Q' THEN 'R' ELSE 'S' END AS session_type,
         driver_id, position AS quali_position, seq
  FROM qualifying WHERE session_type IN ('Q', 'SQ', 'Sprint Shootout')),
rwq AS (
  SELECT r.*, a.quali_position FROM results r
  LEFT JOIN aligned a ON a.series_id = r.series_id AND a.race_year = r.race_year AND a.race_round = r.race_round
                     AND a.session_type = r.session_type AND a.driver_id = r.driver_id),
filled AS (
  SELECT *, coalesce(quali_position, grid) AS quali_position_filled,
         CASE WHEN status = 'Finished' THEN 1 ELSE 0 END AS finished
  FROM rwq),
team_points AS (
  SELECT series_id, race_year, race_round, constructor_id, sum(points) AS team_points, count(*) AS rows
  FROM results GROUP BY ALL),
driver_lagged AS (
  SELECT *, coalesce(avg(points) OVER (PARTITION BY series_id, driver_id
                                       ORDER BY race_year, race_round, session_type, seq
                                       ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS driver_form
  FROM filled),
team_lagged AS (
  SELECT *, coalesce(avg(team_points) OVER (PARTITION BY series_id, constructor_id ORDER BY race_year, race_round
                                            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS team_form
  FROM team_points),
driver_global AS (
  SELECT *, coalesce(avg(lag) OVER (PARTITION BY series_id ORDER BY race_year, race_round, session_type, seq
                                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS driver_form_global
  FROM (SELECT *, lag(points) OVER (PARTITION BY series_id, driver_id
                                    ORDER BY race_year, race_round, session_type, seq) AS lag FROM results)),
team_global AS (
  SELECT *, coalesce(avg(lag) OVER (PARTITION BY series_id ORDER BY race_year, race_round, constructor_id
                                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS team_form_global
  FROM (SELECT *, lag(team_points) OVER (PARTITION BY series_id, constructor_id
                                         ORDER BY race_year, race_round) AS lag FROM team_points)),
features AS (
  SELECT d.seq, d.series_id, d.race_year, d.race_round, d.session_type, d.driver_id, d.constructor_id, d.grid,
         d.position, d.points, d.status, d.quali_position_filled AS quali_position, 1 - d.finished AS dnf,
         d.driver_form, coalesce(t.team_form, 0) AS team_form
  FROM driver_lagged d
  LEFT JOIN team_lagged t ON t.series_id = d.series_id AND t.race_year = d.race_year
                         AND t.race_round = d.race_round AND t.constructor_id = d.constructor_id),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, driver_id
                               ORDER BY race_year DESC, race_round DESC, session_type DESC, seq DESC) AS back
  FROM filled),
team_recent AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, constructor_id ORDER BY race_year DESC, race_round DESC)
           AS back
  FROM team_points)
"""

ALIGN_QUALI_SESSIONS_SQL = FEATURE_SQL_CTES + "SELECT * FROM aligned"

RESULTS_WITH_QUALI_SQL = FEATURE_SQL_CTES + "SELECT * FROM rwq"

DNF_FLAG_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, session_type, driver_id, status, 1 - finished AS dnf FROM filled
"""

QUALI_FALLBACK_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, session_type, driver_id, grid, quali_position, quali_position_filled
FROM filled
"""

TEAM_ROUND_POINTS_SQL = FEATURE_SQL_CTES + "SELECT * FROM team_points"

DRIVER_FORM_LAGGED_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, session_type, driver_id, driver_form FROM driver_lagged
"""

TEAM_FORM_LAGGED_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, constructor_id, team_form FROM team_lagged
"""

DRIVER_FORM_LAGGED_GLOBAL_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, session_type, driver_id, lag, driver_form_global FROM driver_global
"""

TEAM_FORM_LAGGED_GLOBAL_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, constructor_id, lag, team_form_global FROM team_global
"""

DRIVER_FORM_LATEST_SQL = FEATURE_SQL_CTES + """
SELECT series_id, driver_id, avg(points) AS driver_form, CAST(count(*) AS INTEGER) AS rows_used
FROM recent WHERE back <= 5 GROUP BY ALL
"""

TEAM_FORM_LATEST_SQL = FEATURE_SQL_CTES + """
SELECT series_id, constructor_id, avg(team_points) AS team_form, CAST(count(*) AS INTEGER) AS rows_used
FROM team_recent WHERE back <= 5 GROUP BY ALL
"""

QUALI_PROFILE_SQL = FEATURE_SQL_CTES + """
SELECT series_id, driver_id, avg(quali_position_filled) AS q_proxy, stddev_samp(quali_position_filled) AS q_stdev,
       CAST(count(*) AS INTEGER) AS rows_used
FROM recent WHERE back <= 10 GROUP BY ALL
"""

CHRONOLOGICAL_ORDER_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, session_type, driver_id, seq,
       CAST(row_number() OVER (PARTITION BY series_id, driver_id
                               ORDER BY race_year, race_round, session_type, seq) AS INTEGER) AS driver_row,
       CAST(row_number() OVER (PARTITION BY series_id
                               ORDER BY race_year, race_round, session_type, seq) AS INTEGER) AS series_row
FROM results
"""

FEATURE_TABLE_SQL = FEATURE_SQL_CTES + "SELECT * FROM features"

TRAINING_FRAME_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, race_round, session_type, driver_id, points,
       coalesce(driver_id, 'unknown') AS driver_key, coalesce(constructor_id, 'unknown') AS constructor_key,
       coalesce(CAST(grid AS DOUBLE), 0) AS grid, coalesce(CAST(quali_position AS DOUBLE), 0) AS quali_position,
       coalesce(driver_form, 0) AS driver_form, coalesce(team_form, 0) AS team_form
FROM features
"""

REFRESH_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL

LATEST_TEAM_SQL = FEATURE_SQL_CTES + """
SELECT series_id, driver_id, t.constructor_id, t.race_year, t.race_round FROM (
  SELECT series_id, driver_id,
         arg_max(struct_pack(constructor_id, race_year, race_round),
                 struct_pack(race_year, race_round, session_type, seq)) AS t
  FROM results WHERE constructor_id IS NOT NULL GROUP BY ALL)
"""

DNF_RATE_SQL = FEATURE_SQL_CTES + """
SELECT series_id, driver_id, avg(1 - finished) AS dnf_rate, count(*) AS rows FROM filled GROUP BY ALL
"""

POINTS_STDDEV_SQL = FEATURE_SQL_CTES + """
SELECT series_id, count(*) AS rows, stddev_samp(points) AS points_sd FROM results GROUP BY series_id
UNION ALL
SELECT NULL, count(*), stddev_samp(points) FROM results
"""

SEASON_STANDINGS_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, driver_id, constructor_id, points, wins, entries,
       CAST(row_number() OVER (PARTITION BY series_id, race_year ORDER BY points DESC, driver_id NULLS LAST) AS INTEGER) AS rank
FROM (SELECT series_id, race_year, driver_id, sum(points) AS points,
             count(*) FILTER (WHERE session_type = 'R' AND position = 1) AS wins, count(*) AS entries,
             arg_max(constructor_id, struct_pack(race_round, session_type, seq)) AS constructor_id
      FROM results GROUP BY ALL)
"""

CONSTRUCTOR_STANDINGS_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, constructor_id, points, wins, entries,
       CAST(row_number() OVER (PARTITION BY series_id, race_year ORDER BY points DESC NULLS LAST, constructor_id)
            AS INTEGER) AS rank
FROM (SELECT series_id, race_year, constructor_id, sum(points) AS points,
             count(*) FILTER (WHERE session_type = 'R' AND position = 1) AS wins, count(*) AS entries
      FROM results WHERE constructor_id IS NOT NULL GROUP BY ALL)
"""

TEAMMATE_BATTLES_SQL = FEATURE_SQL_CTES + """
SELECT series_id, race_year, constructor_id, driver_id, count(*) AS sessions,
       count(*) FILTER (WHERE rnk = 1 AND at_best = 1) AS ahead,
       round(count(*) FILTER (WHERE rnk = 1 AND at_best = 1) / count(*), 6) AS ahead_share
FROM (SELECT *, count(*) FILTER (WHERE rnk = 1) OVER st AS at_best
      FROM (SELECT *, rank() OVER (st ORDER BY position) AS rnk, count(*) OVER st AS entrants
            FROM results
            WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL AND position IS NOT NULL
            WINDOW st AS (PARTITION BY series_id, race_year, race_round, session_type, constructor_id))
      WINDOW st AS (PARTITION BY series_id, race_year, race_round, session_type, constructor_id))
WHERE entrants > 1
GROUP BY ALL
"""
