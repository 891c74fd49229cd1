"""Explicit schemas and readers for the landed feed tables.

Every read names its schema, so a feed that drifts fails loudly instead of
being re-inferred, and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.functions.text import nan_to_null
from formcast.plans.storage import path_exists, stored, with_series_part

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_ID_COLUMNS = [
    ("seq", _L), ("series_id", _S), ("race_year", _I), ("race_round", _I), ("session_type", _S),
    ("DriverNumber", _S), ("DriverId", _S), ("ConstructorId", _S), ("TeamName", _S), ("ConstructorName", _S),
]

SCHEMAS = {
    "session_results": _schema(*_ID_COLUMNS, ("GridPosition", _D), ("Position", _D), ("Points", _D),
                               ("Status", _S), ("landed_at", _TS)),
    "quali_results": _schema(*_ID_COLUMNS, ("Position", _D), ("Q1", _L), ("Q2", _L), ("Q3", _L),
                             ("landed_at", _TS)),
    "schedule_feed": _schema(
        ("seq", _L), ("series_id", _S), ("race_year", _I), ("RoundNumber", _I), ("EventName", _S),
        ("EventDate", _TS), ("Location", _S), ("Country", _S), ("Session1", _S), ("Session2", _S),
        ("Session3", _S), ("Session4", _S), ("Session5", _S),
        ("Circuit", _schema(("circuitId", _S), ("Location", _schema(("locality", _S), ("country", _S))))),
        ("landed_at", _TS)),
    "driver_lookup": _schema(("seq", _L), ("DriverId", _S), ("Abbreviation", _S), ("GivenName", _S),
                             ("FamilyName", _S), ("Nationality", _S), ("series_id", _S), ("race_year", _I),
                             ("landed_at", _TS)),
    "team_lookup": _schema(("seq", _L), ("ConstructorId", _S), ("Name", _S), ("Nationality", _S),
                           ("series_id", _S), ("race_year", _I), ("landed_at", _TS)),
    "standings_docs": _schema(("doc_id", _L), ("series_id", _S), ("fetched_at", _TS), ("body", _S)),
    "schedule_docs": _schema(("doc_id", _L), ("series_id", _S), ("season", _I), ("fetched_at", _TS),
                             ("body", _S)),
    "forecast_requests": _schema(("request_id", _L), ("series_id", _S), ("submitted_at", _TS), ("body", _S)),
    "driver_crosswalk": _schema(("external_id", _S), ("stored_id", _S)),
    "team_crosswalk": _schema(("external_id", _S), ("stored_id", _S)),
}

FEED_TABLES = ("schedule_feed", "session_results", "quali_results", "driver_lookup", "team_lookup")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, '<root>/<name>.parquet', under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The five landed feeds a history load reads."""

    schedule_feed: DataFrame
    session_results: DataFrame
    quali_results: DataFrame
    driver_lookup: DataFrame
    team_lookup: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(*(read_table(spark, root, name) for name in FEED_TABLES))

    def without_lap_times(self) -> "Feeds":
        """The same rows with null lap times, which make up much of what a qualifying row weighs; positions stay."""
        return replace(self, quali_results=self.quali_results.withColumns({c: F.lit(None).cast("long") for c in ("Q1", "Q2", "Q3")}))

    def landed_by(self, cut_text: str) -> "Feeds":
        """Only the rows landed at or before a cut-off, as a load at that time saw them."""
        cut = F.lit(cut_text).cast("timestamp_ntz")
        return Feeds(*(getattr(self, name).filter(F.col("landed_at") <= cut) for name in FEED_TABLES))

    def of_parts(self, parts: set[tuple[int, int]]) -> "Feeds":
        """Only the schedule and session rows of the given parts of the season tables (race_year, series_part); lookups stay whole."""
        cell = F.concat_ws("|", "race_year", "series_part")
        wanted = [f"{year}|{part}" for year, part in parts]
        keep = {name: with_series_part(getattr(self, name)).where(F.col("race_year").isin([y for y, _ in parts]) & cell.isin(wanted)).drop("series_part")
                for name in ("schedule_feed", "session_results", "quali_results")}
        return replace(self, **keep)


def _season_locations(spark: SparkSession, path: str, years: range) -> dict[int | None, str]:
    """Where each season lies: by a '{year}' template or in folders partitioned by race_year; None stands for one location with all of them."""
    if "{year}" in path:
        return {year: path.format(year=year) for year in years}
    folders = {year: f"{path}/race_year={year}" for year in years}
    present = {year: folder for year, folder in folders.items() if path_exists(spark, folder)}
    return present or {None: path}


def read_session_feed(spark: SparkSession, path: str, first_year: int = 2018, last_year: int = 2026, fmt: str = "parquet",
                      corrupt_column: str = "_corrupt_record", skipped: list[int] | None = None):
    """Read landed race and sprint results for a range of seasons.

    ``path`` is a template with '{year}', a folder partitioned by race_year, or one location that holds every season. Seasons that lie apart are read and
    staged one by one; one with a file that is missing or cannot be read to its end is skipped whole, and its year added to ``skipped``. A single
    location must be readable. NaN grid, position or points become null. Returns ``(rows, corrupt)``: for text formats, rows that do not parse land in
    ``corrupt`` (one column with the raw text); for Parquet it is None.
    """
    schema = SCHEMAS["session_results"]
    text_format = fmt in ("json", "csv")
    landed = T.StructType(schema.fields + [T.StructField(corrupt_column, _S, True)]) if text_format else schema
    reader = spark.read.schema(landed).format(fmt)
    if text_format:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if fmt == "csv":
        reader = reader.option("header", "true")
    in_range = F.col("race_year").between(first_year, last_year)
    seasons = []
    for year, location in _season_locations(spark, path.rstrip("/"), range(first_year, last_year + 1)).items():
        if year is None:
            rows = reader.load(location)
            seasons.append(stored(rows, "landed-rows") if text_format else rows)
            continue
        try:
            whole = reader.option("basePath", path).load(location) if "{year}" not in path else reader.load(location)
            seasons.append(stored(whole, f"season-{year}"))
        except (AnalysisException, Py4JJavaError, PySparkException) as exc:
            if not re.search("PATH_NOT_FOUND|FAILED_READ_FILE|CANNOT_READ_FILE", str(exc)):
                raise
            if skipped is not None:
                skipped.append(year)
    raw = reduce(DataFrame.unionByName, seasons) if seasons else spark.createDataFrame([], landed)
    corrupt = None
    if text_format:
        corrupt = raw.filter(F.col(corrupt_column).isNotNull()).select(corrupt_column)
        raw = raw.filter(F.col(corrupt_column).isNull())
    numbers = ("GridPosition", "Position", "Points")
    return raw.filter(in_range).select(*[nan_to_null(F.col(c)).alias(c) if c in numbers else F.col(c) for c in schema.fieldNames()]), corrupt
