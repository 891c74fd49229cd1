"""From landed session feeds to the six history tables.

Every landed row is first given a driver and team id (modern id columns or the
car-number / team-name fallback layout), typed, and restricted to completed
events. Per natural key the first landed row (lowest seq) is the candidate;
later corrections and redeliveries never apply. Sessions with bad candidates are
quarantined: a bad race session rejects its whole weekend, any other bad session
only itself.

Partitioning: the two session feeds are hash-partitioned once on the weekend
key (series_id, race_year, race_round). Every later window and aggregate here
groups by a superset of that key, so Spark reuses the partitioning instead of
shuffling again. A weekend holds a few dozen rows per session, so no partition
is ever dominated by one key; the hot team key is never a partitioning key here.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.text import driver_placeholder, format_lap_time, is_missing
from formcast.operators.schedule import (
    DEFAULT_AS_OF, EVENT_KEY, circuit_fields, completed_events, schedule_in_force, sprint_flags,
)
from formcast.plans.storage import stored
from formcast.session import as_timestamp_text
from formcast.sources.feeds import Feeds

WEEKEND = EVENT_KEY
SESSION = [*WEEKEND, "session_type"]
NATURAL_KEY = [*SESSION, "driver_id"]

RESULT_COLUMNS = ["seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id",
                  "grid", "position", "points", "status"]
QUALI_COLUMNS = ["seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id",
                 "position", "q1", "q2", "q3"]
#: What the tables and the quarantine take from the checked candidates.
CHECKED_COLUMNS = ["source", *RESULT_COLUMNS, "Q1", "Q2", "Q3", "is_sprint", "reason", "rows"]

def _null(dtype: str):
    return F.lit(None).cast(dtype)


def feed_rows(session_results: DataFrame, quali_results: DataFrame) -> DataFrame:
    """Both session feeds in one frame with a source column, partitioned by weekend.

    A row with a ConstructorId makes its session modern, so the car number and
    team names that it carries are never used and do not travel with it.
    """
    fallback = [F.when(F.col("ConstructorId").isNull(), F.col(c)).alias(c) for c in ("DriverNumber", "TeamName", "ConstructorName")]
    ids = ["seq", "series_id", "race_year", "race_round", "session_type", "DriverId", "ConstructorId", *fallback]
    res = session_results.select(
        F.lit("results").alias("source"), *ids, "GridPosition", "Position", "Points", "Status",
        _null("long").alias("Q1"), _null("long").alias("Q2"), _null("long").alias("Q3"),
    )
    qua = quali_results.select(
        F.lit("qualifying").alias("source"), *ids, _null("double").alias("GridPosition"), "Position",
        _null("double").alias("Points"), _null("string").alias("Status"), "Q1", "Q2", "Q3",
    )
    return res.unionByName(qua).repartition(*WEEKEND)


def normalize(rows: DataFrame) -> DataFrame:
    """Add driver_id, constructor_id, layout and rejected to feed rows.

    A session (rows of one source with equal series, year, round and landed
    session type) is modern when any row has a ConstructorId; its ids are taken
    as landed. Otherwise the driver id is the car number and the team id is
    TeamName when the session has any, else ConstructorName; a fallback session
    with neither is rejected.
    """
    session = Window.partitionBy("source", *SESSION)
    modern = F.max(F.col("ConstructorId").isNotNull()).over(session)
    has_team_name = F.max(F.col("TeamName").isNotNull()).over(session)
    has_constructor_name = F.max(F.col("ConstructorName").isNotNull()).over(session)
    return (
        rows.withColumn("_modern", modern)
        .withColumn("_team_name", has_team_name)
        .withColumn("_constructor_name", has_constructor_name)
        .withColumn("driver_id", F.when(F.col("_modern"), F.col("DriverId")).otherwise(F.col("DriverNumber").cast("string")))
        .withColumn(
            "constructor_id",
            F.when(F.col("_modern"), F.col("ConstructorId"))
            .when(F.col("_team_name"), F.col("TeamName"))
            .otherwise(F.col("ConstructorName")),
        )
        .withColumn("layout", F.when(F.col("_modern"), F.lit("modern")).otherwise(F.lit("fallback")))
        .withColumn("rejected", ~F.col("_modern") & ~F.col("_team_name") & ~F.col("_constructor_name"))
        .drop("_modern", "_team_name", "_constructor_name")
    )


def typed(normalized: DataFrame) -> DataFrame:
    """Stored session type, INT grid and position, and a cast_ok flag.

    'Sprint Shootout' is stored as 'SQ'; the landed type stays in
    landed_session_type. A null or NaN grid of a result row, or a null or NaN
    position of any row, becomes null and clears cast_ok.
    """
    is_result = F.col("source") == "results"
    bad_grid = is_result & is_missing(F.col("GridPosition"))
    bad_position = is_missing(F.col("Position"))
    return (
        normalized.withColumn("landed_session_type", F.col("session_type"))
        .withColumn("session_type", F.when(F.col("session_type") == "Sprint Shootout", F.lit("SQ"))
                    .otherwise(F.col("session_type")))
        .withColumn("grid", F.when(is_result & ~bad_grid, F.col("GridPosition").cast("int")))
        .withColumn("position", F.when(~bad_position, F.col("Position").cast("int")))
        .withColumn("points", F.when(is_result, F.col("Points")))
        .withColumn("status", F.when(is_result, F.col("Status")))
        .withColumn("cast_ok", ~(bad_grid | bad_position))
    )


def first_landed(rows: DataFrame, key) -> DataFrame:
    """The lowest-seq row per key; rows equal in seq are copies, so any one of them."""
    w = Window.partitionBy(*key).orderBy("seq")
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_verdicts(candidates: DataFrame) -> DataFrame:
    """Add each candidate's session verdict: rows (the session's candidate count) and reason.

    Reasons, first applying: 'no_team_columns' (fallback session without any
    team column, rejected alone), 'null_position', 'null_grid' (race or sprint),
    'missing_team'. A bad race session rejects every session of its weekend;
    the others get 'race_session_invalid'. reason is null for accepted rows.

    Both windows (session and weekend) are clustered by the weekend key the
    feed rows are already partitioned on, so the verdicts cost no shuffle and
    the facts are filtered from the same pass.
    """
    is_result = F.col("source") == "results"
    session = Window.partitionBy("source", *SESSION)
    is_race = is_result & (F.col("session_type") == "R")
    own = (
        F.when(F.col("_no_team"), F.lit("no_team_columns"))
        .when(F.col("_null_position"), F.lit("null_position"))
        .when(F.col("_null_grid"), F.lit("null_grid"))
        .when(F.col("_missing_team"), F.lit("missing_team"))
    )
    bad_race = is_race & F.col("_own").isNotNull() & (F.col("_own") != "no_team_columns")
    reason = (
        F.when(F.col("_own") == "no_team_columns", F.col("_own"))
        .when(F.col("_weekend_bad") & ~is_race, F.lit("race_session_invalid"))
        .otherwise(F.col("_own"))
    )
    return (
        candidates.select(
            "*",
            F.count(F.lit(1)).over(session).alias("rows"),
            F.max("rejected").over(session).alias("_no_team"),
            F.max(is_missing(F.col("Position"))).over(session).alias("_null_position"),
            F.max(is_result & is_missing(F.col("GridPosition"))).over(session).alias("_null_grid"),
            F.max(F.col("constructor_id").isNull()).over(session).alias("_missing_team"),
        )
        .withColumn("_own", own)
        .withColumn("_weekend_bad", F.max(bad_race).over(Window.partitionBy(*WEEKEND)))
        .withColumn("reason", reason)
        .drop("_no_team", "_null_position", "_null_grid", "_missing_team", "_own", "_weekend_bad")
    )


class History:
    """The history tables a load would write from the given feeds at as_of.

    Attributes are lazy DataFrames built once and shared, so one Spark plan can
    reuse the same exchanges. ``quarantine=False`` builds the tables as if no
    session were rejected, which is what the constraint checks inspect.
    """

    def __init__(self, feeds: Feeds, as_of=DEFAULT_AS_OF, quarantine: bool = True):
        self.feeds = feeds
        self.as_of = as_timestamp_text(as_of)
        self.quarantine_enabled = quarantine

    def without_quarantine(self) -> "History":
        """The same feeds and candidates, with no session rejected (what the constraint checks inspect)."""
        other = History(self.feeds, self.as_of, quarantine=False)
        for name in ("in_force", "events", "weekends", "normalized", "typed", "candidates", "checked"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    def with_facts(self, race_events: DataFrame, results: DataFrame, qualifying: DataFrame) -> "History":
        """The same feeds with events and facts that are stored already, for the tables that follow from them."""
        other = History(self.feeds, self.as_of)
        other.__dict__.update(race_events=race_events, results=results, qualifying=qualifying)
        return other

    def materialize(self) -> "History":
        """Write the checked candidate rows of both feeds to the shared checkpoint
        folder, as Parquet. Jobs that read results, qualifying and the quarantine
        in several branches then read the columns they need instead of rebuilding
        the chain per branch, and their plans start from a short lineage. The
        schedule in force is written first, since most tables need it."""
        if "in_force" not in self.__dict__:
            self.__dict__["in_force"] = stored(self.in_force, "schedule-in-force")
        self.__dict__["checked"] = stored(self.checked, "checked-rows")
        return self

    # schedule -----------------------------------------------------------
    @cached_property
    def in_force(self) -> DataFrame:
        return schedule_in_force(self.feeds.schedule_feed, self.as_of)

    @cached_property
    def events(self) -> DataFrame:
        return completed_events(self.feeds.schedule_feed, self.as_of, in_force=self.in_force)

    @cached_property
    def weekends(self) -> DataFrame:
        """Completed events, one row each, with is_sprint."""
        flags = sprint_flags(self.in_force).select(*WEEKEND, "is_sprint")
        return self.events.select(*WEEKEND).join(flags, WEEKEND, "left")

    # session rows -------------------------------------------------------
    @cached_property
    def normalized(self) -> DataFrame:
        return normalize(feed_rows(self.feeds.session_results, self.feeds.quali_results))

    @cached_property
    def typed(self) -> DataFrame:
        return typed(self.normalized)

    @cached_property
    def candidates(self) -> DataFrame:
        in_events = self.typed.join(self.weekends, WEEKEND)
        return first_landed(in_events, ["source", *NATURAL_KEY])

    @cached_property
    def checked(self) -> DataFrame:
        """Candidates with their session verdict (rows, reason)."""
        return with_verdicts(self.candidates).select(*CHECKED_COLUMNS)

    @cached_property
    def rejected_sessions(self) -> DataFrame:
        """Rejected sessions with reason and candidate rows (quarantine table rows)."""
        rejected = self.checked.filter(F.col("reason").isNotNull())
        if not self.quarantine_enabled:
            rejected = rejected.filter(F.lit(False))
        return rejected.select(*SESSION, "reason", "rows").distinct()

    def _accepted(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("reason").isNull()) if self.quarantine_enabled else rows

    # facts --------------------------------------------------------------
    @cached_property
    def results(self) -> DataFrame:
        rows = (
            self.checked.filter(F.col("source") == "results")
            .filter((F.col("session_type") == "R")
                    | ((F.col("session_type") == "S") & F.coalesce(F.col("is_sprint"), F.lit(False))))
        )
        return self._accepted(rows).select(*RESULT_COLUMNS)

    @cached_property
    def qualifying(self) -> DataFrame:
        rows = (
            self.checked.filter(F.col("source") == "qualifying")
            .filter((F.col("session_type") == "Q")
                    | ((F.col("session_type") == "SQ") & F.coalesce(F.col("is_sprint"), F.lit(False))))
        )
        return self._accepted(rows).select(
            "seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id",
            "position", format_lap_time(F.col("Q1")).alias("q1"), format_lap_time(F.col("Q2")).alias("q2"),
            format_lap_time(F.col("Q3")).alias("q3"),
        )

    # dimensions ---------------------------------------------------------
    @cached_property
    def race_events(self) -> DataFrame:
        """Completed events whose race session was not rejected (other than for missing team columns)."""
        events = self.events
        rej = self.rejected_sessions.filter(
            (F.col("session_type") == "R") & (F.col("reason") != "no_team_columns")
        ).select(*WEEKEND).distinct()
        return events.join(rej, WEEKEND, "left_anti")

    @cached_property
    def event_circuits(self) -> DataFrame:
        return circuit_fields(self.in_force).select(
            *WEEKEND, "seq", "circuit_id", "circuit_name", "circuit_location", "circuit_country"
        )

    @cached_property
    def races(self) -> DataFrame:
        return (
            self.race_events.join(self.event_circuits.drop("seq"), WEEKEND, "left")
            .select(*WEEKEND, "circuit_id", F.col("event_name").alias("name"), F.col("event_date").alias("date"))
        )

    @cached_property
    def circuits(self) -> DataFrame:
        fields = self.event_circuits.join(self.race_events.select(*WEEKEND), WEEKEND, "left_semi")
        return fields.groupBy("circuit_id").agg(
            F.min_by(F.struct("circuit_name", "circuit_location", "circuit_country"), "seq").alias("c")
        ).select(
            "circuit_id", F.col("c.circuit_name").alias("name"), F.col("c.circuit_location").alias("location"),
            F.col("c.circuit_country").alias("country"),
        )

    def _entity_ids(self, column: str) -> DataFrame:
        return (
            self.results.select(column).unionByName(self.qualifying.select(column))
            .filter(F.col(column).isNotNull()).distinct()
        )

    @cached_property
    def drivers(self) -> DataFrame:
        look = self.feeds.driver_lookup.groupBy(F.col("DriverId").alias("driver_id")).agg(
            F.min_by(F.struct("Abbreviation", "GivenName", "FamilyName", "Nationality"), "seq").alias("l")
        )
        ids = self._entity_ids("driver_id")
        hit = F.col("l").isNotNull()
        return ids.join(look, "driver_id", "left").select(
            "driver_id",
            F.when(hit, F.col("l.Abbreviation")).otherwise(F.col("driver_id")).alias("code"),
            F.when(hit, F.col("l.GivenName")).otherwise(driver_placeholder(F.col("driver_id"))).alias("given_name"),
            F.when(hit, F.col("l.FamilyName")).otherwise(F.lit("")).alias("family_name"),
            F.when(hit, F.col("l.Nationality")).otherwise(F.lit("")).alias("nationality"),
        )

    @cached_property
    def constructors(self) -> DataFrame:
        look = self.feeds.team_lookup.groupBy(F.col("ConstructorId").alias("constructor_id")).agg(
            F.min_by(F.struct("Name", "Nationality"), "seq").alias("l")
        )
        ids = self._entity_ids("constructor_id")
        hit = F.col("l").isNotNull()
        return ids.join(look, "constructor_id", "left").select(
            "constructor_id",
            F.when(hit, F.col("l.Name")).otherwise(F.col("constructor_id")).alias("name"),
            F.when(hit, F.col("l.Nationality")).otherwise(F.lit("")).alias("nationality"),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


TABLE_KEYS = {
    "circuits": ["circuit_id"],
    "drivers": ["driver_id"],
    "constructors": ["constructor_id"],
    "races": ["series_id", "race_year", "race_round"],
    "results": NATURAL_KEY,
    "qualifying": NATURAL_KEY,
}

NOT_NULL = {
    "circuits": ["circuit_id", "name"],
    "drivers": ["driver_id"],
    "constructors": ["constructor_id", "name"],
    "races": ["series_id", "race_year", "race_round", "circuit_id", "name", "date"],
    "results": ["seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id",
                "grid", "points"],
    "qualifying": ["seq", "series_id", "race_year", "race_round", "session_type", "driver_id", "constructor_id",
                   "position"],
}

FOREIGN_KEYS = [
    ("results", "races", ["series_id", "race_year", "race_round"]),
    ("results", "drivers", ["driver_id"]),
    ("results", "constructors", ["constructor_id"]),
    ("qualifying", "races", ["series_id", "race_year", "race_round"]),
    ("qualifying", "drivers", ["driver_id"]),
    ("qualifying", "constructors", ["constructor_id"]),
    ("races", "circuits", ["circuit_id"]),
]


def constraint_violations(tables: dict) -> DataFrame:
    """Rows of the six history tables that break a declared rule.

    Rules: not-null columns (NaN counts as null), primary keys, unique
    constructor names (every row but the smallest constructor_id reported) and
    foreign keys (a null reference is not checked). One row per broken rule
    and row: table_name, rule, column_name, row_key ('|'-joined key values), seq.
    """
    parts = []

    def emit(df, table, rule, column_name):
        key = TABLE_KEYS[table]
        seq = F.col("seq") if table in ("results", "qualifying") else _null("long")
        parts.append(df.select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column_name).alias("column_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("row_key"), seq.alias("seq"),
        ))

    for table, columns in NOT_NULL.items():
        df = tables[table]
        types = dict(df.dtypes)
        broken = F.array(*[
            F.when(is_missing(F.col(c)) if types[c] in ("double", "float") else F.col(c).isNull(), F.lit(c))
            for c in columns])
        rows = df.withColumn("_column", F.explode(F.filter(broken, lambda x: x.isNotNull())))
        parts.append(rows.select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), F.col("_column").alias("column_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in TABLE_KEYS[table]]).alias("row_key"),
            (F.col("seq") if table in ("results", "qualifying") else _null("long")).alias("seq"),
        ))
    # Only keys whose hash occurs twice can be repeated; these few rows are then counted by the key itself.
    hashed = {table: tables[table].withColumn("_hash", F.xxhash64(F.lit(table), *key)) for table, key in TABLE_KEYS.items()}
    hashes = reduce(DataFrame.union, [df.select("_hash") for df in hashed.values()])
    repeated = stored(hashes.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated-keys")
    for table, key in TABLE_KEYS.items():
        df = hashed[table].join(repeated, "_hash", "left_semi").drop("_hash")
        dup = df.groupBy(*key).count().filter(F.col("count") > 1).drop("count")
        emit(df.join(dup, key, "left_semi"), table, "primary_key", ",".join(key))
    cons = tables["constructors"]
    first = cons.groupBy("name").agg(F.min("constructor_id").alias("_first"))
    clash = cons.join(first, "name").filter(F.col("constructor_id") != F.col("_first"))
    emit(clash, "constructors", "unique", "name")
    # All references and all keys that they can name are settled by one aggregate; only keys that are missing go back to the rows.
    text = lambda cols: F.when(F.concat(*[F.col(c).cast("string") for c in cols]).isNotNull(), F.to_json(F.struct(*[F.col(c).cast("string") for c in cols])))
    reference = lambda child, parent, cols: F.struct(F.lit(parent).alias("parent"), F.lit(",".join(cols)).alias("column_name"), text(cols).alias("key"))
    children, keys = [], []
    for child in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        own = [F.lit(child).alias("table_name"), F.concat_ws("|", *[F.col(k).cast("string") for k in TABLE_KEYS[child]]).alias("row_key"),
               (F.col("seq") if child in ("results", "qualifying") else _null("long")).alias("seq")]
        named = tables[child].select(*own, F.explode(F.array(*[reference(*fk) for fk in FOREIGN_KEYS if fk[0] == child])).alias("r"))
        children.append(named.select("table_name", "row_key", "seq", "r.*").filter(F.col("key").isNotNull()))
    for parent, cols in dict.fromkeys((parent, tuple(cols)) for _, parent, cols in FOREIGN_KEYS):
        keys.append(tables[parent].select(F.lit(parent).alias("parent"), text(cols).alias("key"), F.lit(1).alias("present")))
    references = reduce(DataFrame.unionByName, children)
    named = reduce(DataFrame.unionByName, [*keys, references.select("parent", "key", F.lit(0).alias("present"))])
    missing = named.groupBy("parent", "key").agg(F.max("present").alias("present")).filter("present = 0").drop("present")
    missing = stored(missing, "missing-keys")  # mostly few, so that the references need no shuffle
    parts.append(references.join(missing, ["parent", "key"], "left_semi").select("table_name", F.lit("foreign_key").alias("rule"), "column_name", "row_key", "seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_violations(history: History) -> DataFrame:
    """Constraint violations of the tables a load would write if nothing were quarantined."""
    h = history.without_quarantine()
    return constraint_violations({name: h.table(name) for name in TABLE_KEYS})


def distinct_entities(h: History) -> DataFrame:
    """Distinct drivers and teams named by usable feed rows, with lookup labels or placeholders."""
    rows = h.normalized.filter(~F.col("rejected"))
    parts = []
    for kind, col, lookup, look_id, label in (
        ("driver", "driver_id", h.feeds.driver_lookup, "DriverId", F.concat_ws(" ", F.col("GivenName"), F.col("FamilyName"))),
        ("team", "constructor_id", h.feeds.team_lookup, "ConstructorId", F.col("Name")),
    ):
        ids = rows.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("entity_id")).agg(
            F.min("seq").alias("first_seq"))
        look = lookup.groupBy(F.col(look_id).alias("entity_id")).agg(
            F.min_by(label, "seq").alias("_label"), F.lit(True).alias("_hit"))
        fallback = driver_placeholder(F.col("entity_id")) if kind == "driver" else F.col("entity_id")
        parts.append(ids.join(look, "entity_id", "left").select(
            F.lit(kind).alias("kind"), "entity_id", "first_seq",
            F.coalesce(F.col("_hit"), F.lit(False)).alias("from_lookup"),
            F.when(F.col("_hit"), F.col("_label")).otherwise(fallback).alias("label"),
        ))
    return parts[0].unionByName(parts[1])


def entity_labels(h: History) -> DataFrame:
    """Placeholder attributes written for entities of fallback-layout sessions."""
    rows = h.normalized.filter((F.col("layout") == "fallback") & ~F.col("rejected"))
    drivers = rows.filter(F.col("driver_id").isNotNull()).select(F.col("driver_id").alias("entity_id")).distinct().select(
        F.lit("driver").alias("kind"), "entity_id", F.col("entity_id").alias("code"),
        driver_placeholder(F.col("entity_id")).alias("given_name"), F.lit("").alias("family_name"),
        _null("string").alias("name"), F.lit("").alias("nationality"),
    )
    teams = rows.filter(F.col("constructor_id").isNotNull()).select(F.col("constructor_id").alias("entity_id")).distinct().select(
        F.lit("team").alias("kind"), "entity_id", _null("string").alias("code"), _null("string").alias("given_name"),
        _null("string").alias("family_name"), F.col("entity_id").alias("name"), F.lit("").alias("nationality"),
    )
    out = drivers.unionByName(teams)
    return out.withColumn(
        "full_name",
        F.when(F.col("kind") == "driver", F.concat(F.col("given_name"), F.lit(" "), F.col("family_name")))
        .otherwise(F.col("name")),
    )
