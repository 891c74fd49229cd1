"""History loads: six validated tables, with the quarantine and constraint-violation tables beside them.

A load decides every season from all of its landed rows, so the tables end up the same however the landed rows were split between
loads. An update after an earlier load computes only the parts of the season tables in which something changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.ingest import WEEKEND, History, history_violations
from formcast.operators.schedule import DEFAULT_AS_OF, as_of_lit
from formcast.plans.storage import SEASON_PARTS, read_table, replace_seasons, replace_table, with_series_part
from formcast.session import as_timestamp_text, checkpoint_root, year_of
from formcast.sources.feeds import Feeds

HISTORY_TABLES = ["circuits", "drivers", "constructors", "races", "results", "qualifying"]
BY_SEASON = ["quarantine", "races", "results", "qualifying"]
SEASON = ["series_id", "race_year"]
_FACT_KEY = "seq bigint, series_id string, race_year int, race_round int, session_type string, driver_id string, constructor_id string"
HISTORY_SCHEMAS = {
    "circuits": "circuit_id string, name string, location string, country string",
    "drivers": "driver_id string, code string, given_name string, family_name string, nationality string",
    "constructors": "constructor_id string, name string, nationality string",
    "races": "series_id string, race_year int, race_round int, circuit_id string, name string, date timestamp_ntz",
    "results": f"{_FACT_KEY}, grid int, position int, points double, status string",
    "qualifying": f"{_FACT_KEY}, position int, q1 string, q2 string, q3 string",
    "quarantine": "series_id string, race_year int, race_round int, session_type string, reason string, rows bigint",
    "loads": "number int, as_of timestamp_ntz, series_parts array<int>",
}


def read_history(spark: SparkSession, warehouse: str, name: str, series_parts: list[int] | None = None) -> DataFrame:
    """A history table as it stands, columns in declared order; without rows where no load has written it."""
    schema = T.StructType.fromDDL(HISTORY_SCHEMAS[name])
    table = read_table(spark, f"{warehouse.rstrip('/')}/{name}", schema, series_parts)
    return spark.createDataFrame([], schema) if table is None else table


def changed_seasons(feeds: Feeds, since, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seasons that a load at ``as_of`` may see otherwise than one at ``since``: a session or schedule row landed after it, an event
    was held in between, or the season was still ahead."""
    last, now = as_of_lit(since), as_of_lit(as_of)
    landed = F.col("landed_at") > last
    held = (F.col("EventDate") > last) & (F.col("EventDate") <= now)
    parts = [feeds.session_results.filter(landed), feeds.quali_results.filter(landed),
             feeds.schedule_feed.filter(landed | held | (F.col("race_year") > year_of(since)))]
    seasons = parts[0].select(*SEASON)
    for part in parts[1:]:
        seasons = seasons.unionByName(part.select(*SEASON))
    return seasons.distinct()


def load_history(spark: SparkSession, feeds: Feeds, warehouse: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Bring the tables under ``warehouse`` to what ``feeds`` give at ``as_of``.

    Everything follows the landed rows: what later rows make invalid goes, and what they make valid comes back. With ``since``, the time
    of a finished load of the same feeds, session rows are read and replaced only for parts of a year in which a season changed after it. A rerun
    adds nothing, and one after a stop completes the load. Returns table_name and row_count of each history table.
    """
    warehouse = warehouse.rstrip("/")
    checkpoint_root(spark)
    changed, parts = feeds, None
    if since is not None:
        parts = {tuple(r) for r in with_series_part(changed_seasons(feeds, since, as_of)).select(*SEASON_PARTS).distinct().collect()}
        changed = feeds.of_parts(parts)
    # Every season table is built from the checked candidate rows, so they are computed once.
    h = History(changed, as_of).materialize()
    for name in BY_SEASON:
        rows = h.rejected_sessions if name == "quarantine" else h.table(name)
        replace_seasons(spark, rows, f"{warehouse}/{name}", lambda *part: parts is None or part in parts)

    # Circuits, drivers and constructors are those that the stored facts name, whichever load wrote them.
    whole = h if parts is None else History(feeds, as_of)
    replace_table(history_violations(whole), f"{warehouse}/constraint_violations")
    if parts is not None:
        races, results, qualifying = (read_history(spark, warehouse, name) for name in ("races", "results", "qualifying"))
        whole = whole.with_facts(whole.events.join(races.select(*WEEKEND), WEEKEND, "left_semi"), results, qualifying)
    for name in ("circuits", "drivers", "constructors"):
        replace_table(whole.table(name), f"{warehouse}/{name}")
    _note_load(spark, warehouse, as_of, sorted({part for _, part in parts}) if parts is not None else None)
    return table_counts(spark, warehouse)


def _note_load(spark: SparkSession, warehouse: str, as_of, series_parts: list[int] | None) -> None:
    """List a finished load with the parts of the series that it may have changed; null stands for all."""
    number = (read_history(spark, warehouse, "loads").agg(F.max("number")).first()[0] or 0) + 1
    row = spark.createDataFrame([(number, as_timestamp_text(as_of), series_parts)], "number int, as_of string, series_parts array<int>")
    row.withColumn("as_of", F.col("as_of").cast("timestamp_ntz")).write.mode("append").parquet(f"{warehouse}/loads")


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    rows = [(name, read_history(spark, warehouse, name).count()) for name in HISTORY_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def update_history(spark: SparkSession, feeds: Feeds, warehouse: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply what landed after the last finished load; a first load when there was none."""
    last = read_history(spark, warehouse, "loads").agg(F.max("as_of")).first()[0]
    return load_history(spark, feeds, warehouse, as_of, since=last)


def incremental_load(spark: SparkSession, feeds: Feeds, warehouse: str, cut="2026-01-01 00:00:00",
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load rows landed by ``cut`` as a load at that time did, unless one has finished; then apply the rest at ``as_of``."""
    if read_history(spark, warehouse, "loads").isEmpty():
        load_history(spark, feeds.landed_by(as_timestamp_text(cut)), warehouse, cut)
    return update_history(spark, feeds, warehouse, as_of)
