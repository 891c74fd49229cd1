"""Flatten fetched JSON documents: standings, season schedules and what-if requests.

Documents are parsed with an explicit schema that carries a corrupt-record
column, so invalid or truncated JSON is recognised in the same pass and yields
no rows, while unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.functions.text import iso_date, whole_number_int

_S = T.StringType()
_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v, True) for k, v in fields.items()])


_RACE = _struct(
    round=_S, raceName=_S, date=_S,
    Circuit=_struct(circuitId=_S, circuitName=_S),
    Sprint=_struct(date=_S),
)

STANDINGS_DOC = _struct(
    MRData=_struct(StandingsTable=_struct(StandingsLists=T.ArrayType(_struct(DriverStandings=T.ArrayType(_struct(
        points=_S,
        Driver=_struct(driverId=_S, givenName=_S, familyName=_S),
        Constructors=T.ArrayType(_struct(constructorId=_S, name=_S)),
    )))))),
    **{_CORRUPT: _S},
)

SCHEDULE_DOC = _struct(MRData=_struct(RaceTable=_struct(Races=T.ArrayType(_RACE))), **{_CORRUPT: _S})

REQUEST_DOC = _struct(
    currentStandings=T.ArrayType(_struct(
        driver=_struct(driverId=_S), constructor=_struct(constructorId=_S), points=_S)),
    remainingRaces=T.ArrayType(_RACE),
    **{_CORRUPT: _S},
)


def is_one_json_value(body):
    """Whether a text is exactly one complete JSON value.

    The parser stops after a first value and ignores what follows, so the text is put where more text has to follow it.
    """
    around = F.from_json(F.concat(F.lit('{"values":['), body, F.lit('],"end":1}')), "values array<string>, end int", _PARSE_OPTIONS)
    return F.coalesce((F.size(around["values"]) == 1) & (around["end"] == 1), F.lit(False))


def parse_json(body, schema: T.StructType):
    """Parse a JSON text column; the result is null for text that is not one complete JSON value."""
    doc = F.from_json(body, schema, _PARSE_OPTIONS)
    return F.when(doc.isNotNull() & doc[_CORRUPT].isNull() & is_one_json_value(body), doc)


def flatten_standings(standings_docs: DataFrame) -> DataFrame:
    """One row per driver entry of each document's first standings list.

    Columns: doc_id, series_id, pos (0-based), driver_ext_id, given_name,
    family_name, constructor_ext_id (first listed team), points. Bad, empty or
    list-less documents give no rows; a driver listed twice gives two rows.
    """
    doc = parse_json(F.col("body"), STANDINGS_DOC)
    first_list = F.try_element_at(doc["MRData"]["StandingsTable"]["StandingsLists"], F.lit(1))
    return (
        standings_docs.select("doc_id", "series_id", first_list["DriverStandings"].alias("entries"))
        .select("doc_id", "series_id", F.posexplode("entries").alias("pos", "e"))
        .select(
            "doc_id", "series_id", F.col("pos").cast("int").alias("pos"),
            F.col("e.Driver.driverId").alias("driver_ext_id"),
            F.col("e.Driver.givenName").alias("given_name"),
            F.col("e.Driver.familyName").alias("family_name"),
            F.try_element_at(F.col("e.Constructors"), F.lit(1))["constructorId"].alias("constructor_ext_id"),
            F.col("e.points").try_cast("double").alias("points"),
        )
    )


def flatten_schedule(schedule_docs: DataFrame) -> DataFrame:
    """One row per race of each schedule document.

    Columns: doc_id, series_id, season, race_idx (0-based), round (null unless a
    whole number), race_name, race_date (null unless 'YYYY-MM-DD'), circuit_id,
    circuit_name, has_sprint, sprint_date. Bad documents give no rows.
    """
    doc = parse_json(F.col("body"), SCHEDULE_DOC)
    return (
        schedule_docs.select("doc_id", "series_id", "season", doc["MRData"]["RaceTable"]["Races"].alias("races"))
        .select("doc_id", "series_id", "season", F.posexplode("races").alias("race_idx", "r"))
        .select(
            "doc_id", "series_id", "season", F.col("race_idx").cast("int").alias("race_idx"),
            whole_number_int(F.col("r.round")).alias("round"),
            F.col("r.raceName").alias("race_name"),
            iso_date(F.col("r.date")).alias("race_date"),
            F.col("r.Circuit.circuitId").alias("circuit_id"),
            F.col("r.Circuit.circuitName").alias("circuit_name"),
            F.col("r.Sprint").isNotNull().alias("has_sprint"),
            iso_date(F.col("r.Sprint.date")).alias("sprint_date"),
        )
    )


def parse_requests(forecast_requests: DataFrame) -> DataFrame:
    """Unpack what-if requests into standings entries, or one error row each.

    message is the first of 'invalid_json', 'missing_keys', 'empty_standings',
    'no_remaining_races' that applies. A valid request gives one row per
    standings entry with pos (0-based), driver_id, constructor_id, points and
    n_sessions (races with a round, plus those of them with a sprint).
    """
    doc = parse_json(F.col("body"), REQUEST_DOC)
    standings, races = doc["currentStandings"], doc["remainingRaces"]
    with_round = F.filter(races, lambda r: r["round"].isNotNull())
    n_sessions = F.size(with_round) + F.size(F.filter(with_round, lambda r: r["Sprint"].isNotNull()))
    message = (
        F.when(doc.isNull(), F.lit("invalid_json"))
        .when(standings.isNull() | races.isNull(), F.lit("missing_keys"))
        .when(F.size(standings) == 0, F.lit("empty_standings"))
        .when(F.size(with_round) == 0, F.lit("no_remaining_races"))
    )
    parsed = forecast_requests.select(
        "request_id", "series_id", message.alias("message"), standings.alias("standings"),
        n_sessions.cast("int").alias("n_sessions"),
    )
    valid = parsed.filter(F.col("message").isNull()).select(
        "request_id", "series_id", F.lit(False).alias("error"), F.lit(None).cast("string").alias("message"),
        F.posexplode("standings").alias("pos", "e"), "n_sessions",
    ).select(
        "request_id", "series_id", "error", "message", F.col("pos").cast("int").alias("pos"),
        F.col("e.driver.driverId").alias("driver_id"),
        F.col("e.constructor.constructorId").alias("constructor_id"),
        F.col("e.points").try_cast("double").alias("points"),
        "n_sessions",
    )
    failed = parsed.filter(F.col("message").isNotNull()).select(
        "request_id", "series_id", F.lit(True).alias("error"), "message",
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("driver_id"),
        F.lit(None).cast("string").alias("constructor_id"), F.lit(None).cast("double").alias("points"),
        F.lit(None).cast("int").alias("n_sessions"),
    )
    return valid.unionByName(failed)


def request_races(forecast_requests: DataFrame) -> DataFrame:
    """The remaining races listed in each parseable request: request_id, race_idx, round, has_sprint."""
    doc = parse_json(F.col("body"), REQUEST_DOC)
    return (
        forecast_requests.select("request_id", "series_id", doc["remainingRaces"].alias("races"))
        .select("request_id", "series_id", F.posexplode("races").alias("race_idx", "r"))
        .select(
            "request_id", "series_id", F.col("race_idx").cast("int").alias("race_idx"),
            F.col("r.round").alias("round_text"),
            whole_number_int(F.col("r.round")).alias("round"),
            F.col("r.Sprint").isNotNull().alias("has_sprint"),
        )
    )
