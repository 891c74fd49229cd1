"""Parquet tables below a warehouse folder, and staged tables below the shared checkpoint folder.

Season tables are partitioned by year and by a part of the series. A load computes the parts in which something changed from all of their landed rows, and
replaces them with Spark's partition overwrite. New rows are staged first, so no table is read while it is written, and
a rerun after a stop writes the same parts again. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.session import checkpoint_root

SEASON_PARTS = ["race_year", "series_part"]
#: Parts into which the series of a year are dealt. A late row rewrites its part of the year.
SERIES_PARTS = 16


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/formcast/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written once below the shared checkpoint folder and read back, for tables that several steps use."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_series_part(df: DataFrame) -> DataFrame:
    return df.withColumn("series_part", F.pmod(F.xxhash64("series_id"), F.lit(SERIES_PARTS)).cast("int"))


def season_writer(rows: DataFrame):
    """A writer of season parts. Rows of a part come together first, in as many files as their size asks for."""
    return rows.hint("rebalance", *SEASON_PARTS).write.partitionBy(*SEASON_PARTS)


def read_table(spark: SparkSession, path: str, schema: T.StructType, series_parts: list[int] | None = None) -> DataFrame | None:
    """The table at ``path``, of a season table only the given parts, or None where there is no table."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(schema).parquet(path)
    if series_parts is not None and "series_part" in rows.columns:
        rows = rows.where(F.col("series_part").isin(series_parts))
    return rows.select(*schema.fieldNames())


def append_absent(spark: SparkSession, df: DataFrame, path: str, key, by_season: bool = False) -> None:
    """Append the rows of ``df`` whose key the table at ``path`` does not hold."""
    present = read_table(spark, path, df.schema)
    if present is not None:
        keys = present.select(*[F.col(k).alias(f"_present_{k}") for k in key]).distinct()
        same = F.lit(True)
        for k in key:
            same = same & F.col(k).eqNullSafe(F.col(f"_present_{k}"))
        df = df.join(keys, same, "left_anti")
    if by_season:
        season_writer(with_series_part(df)).mode("append").parquet(path)
    else:
        df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Make the table at ``path`` hold exactly the rows of ``df``, which may come from the table itself."""
    stored(df, "staged").write.mode("overwrite").parquet(path)


def replace_seasons(spark: SparkSession, df: DataFrame, path: str, in_scope: Callable[[int, int], bool] = lambda year, part: True) -> None:
    """Make the parts of the season table at ``path`` that are ``in_scope`` hold exactly the rows of ``df``, which has no others."""
    staged = stored(with_series_part(df), "staged-seasons")
    parts = lambda rows: {tuple(r) for r in rows.select(*SEASON_PARTS).distinct().collect()}  # at most SERIES_PARTS for each year
    empty = set()
    if path_exists(spark, path):
        written = spark.read.schema("race_year int, series_part int").parquet(path)
        empty = {part for part in parts(written) if in_scope(*part)} - parts(staged)
    season_writer(staged).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    for year, part in empty:  # a partition overwrite leaves parts alone that get no rows
        staged.drop(*SEASON_PARTS).limit(0).write.mode("overwrite").parquet(f"{path}/race_year={year}/series_part={part}")
