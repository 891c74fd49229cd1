"""Keep current standings up to date from standings documents read as a stream.

The table is two append-only parts: heads (series_id, doc_id, fetched_at), one
row each time a series moves to a newer valid document, and rows, the
translated standings of each head document. The current table is the rows of
each series' greatest head. A batch only appends a head that is newer than the
series' current one, so late, older, invalid or redelivered documents change
nothing, and replaying a batch after a restart appends nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators import standings as sx
from formcast.plans.storage import append_absent, new_work_dir, read_table as read_written
from formcast.sources import documents as docs
from formcast.sources.feeds import SCHEMAS, read_table

HEADS_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
ROWS_COLUMNS = ["series_id", "doc_id", "driver_id", "constructor_id", "points", "standing_pos"]
from formcast.streaming import landed_files, table_pattern


def standings_batch_writer(spark: SparkSession, driver_crosswalk: DataFrame, team_crosswalk: DataFrame,
                           table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        flat = docs.flatten_standings(batch)
        with_time = flat.join(batch.select("doc_id", "fetched_at"), "doc_id")
        newest = sx.latest_valid_documents(with_time).join(batch.select("doc_id", "fetched_at"), "doc_id")
        heads = read_written(spark, f"{table}/heads", HEADS_SCHEMA)
        if heads is not None:
            current = heads.groupBy("series_id").agg(F.max(F.struct("fetched_at", "doc_id")).alias("_cur"))
            newest = newest.join(current, "series_id", "left").filter(
                F.col("_cur").isNull() | (F.struct("fetched_at", "doc_id") > F.col("_cur"))).drop("_cur")
        newest = newest.select("series_id", "doc_id", "fetched_at").cache()
        rows = sx.current_standings(batch, flat.join(newest.select("doc_id"), "doc_id", "left_semi"),
                                    driver_crosswalk, team_crosswalk).select(*ROWS_COLUMNS)
        append_absent(spark, rows, f"{table}/rows", ["doc_id", "driver_id"])
        append_absent(spark, newest, f"{table}/heads", ["series_id", "doc_id"])
        newest.unpersist()

    return write


def current_table(spark: SparkSession, table: str) -> DataFrame:
    heads = read_written(spark, f"{table}/heads", HEADS_SCHEMA)
    if heads is None:
        return spark.createDataFrame([], "series_id string, doc_id bigint, driver_id string, constructor_id string, "
                                         "points double, standing_pos int")
    latest = heads.groupBy("series_id").agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id"))
    rows = spark.read.parquet(f"{table}/rows").select(*ROWS_COLUMNS)
    return rows.join(latest, ["series_id", "doc_id"], "left_semi")


def start_standings_stream(spark: SparkSession, source: str, driver_crosswalk: DataFrame,
                           team_crosswalk: DataFrame, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the table at ``source``, one Parquet file or a folder of them; returns the StreamingQuery."""
    stream = landed_files(spark, SCHEMAS["standings_docs"], max_files_per_trigger).parquet(table_pattern(source))
    writer = stream.writeStream.foreachBatch(
        standings_batch_writer(spark, driver_crosswalk, team_crosswalk, table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_standings_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stream the standings documents of ``root`` into a current-standings table and return it."""
    table = (table or new_work_dir(spark, "stream-standings")).rstrip("/")
    query = start_standings_stream(spark, f"{root}/standings_docs.parquet", read_table(spark, root, "driver_crosswalk"),
                                   read_table(spark, root, "team_crosswalk"), table, f"{table}/_checkpoint")
    query.awaitTermination()
    return current_table(spark, table)
