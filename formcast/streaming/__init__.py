"""Structured Streaming jobs: result rows and standings documents as they land."""

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader


def landed_files(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A reader of files as they land. A batch takes all that are there, or at most ``max_files_per_trigger``."""
    reader = spark.readStream.schema(schema)
    return reader if max_files_per_trigger is None else reader.option("maxFilesPerTrigger", max_files_per_trigger)


def table_pattern(path: str) -> str:
    """A pattern that matches only ``path``. File streams take a single file only as a pattern, and a folder either way."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
