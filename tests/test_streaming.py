import os

import pytest
from pyspark.sql import functions as F
from formcast.plans.storage import new_work_dir
from formcast.sources import documents as docs
from formcast.operators import standings as sx
from formcast.sources.feeds import read_table
from formcast.streaming.standings_upsert import current_table, start_standings_stream, streaming_standings_upsert


def _split_by(df, column, parts, out):
    """Write ``df`` as several files in landed order, one per slice of ``column``."""
    bounds = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for i, hi in enumerate(bounds + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) > lo)
        if hi is not None:
            cond = cond & (F.col(column) <= hi)
        df.filter(cond).drop(column).coalesce(1).write.parquet(f"{out}/part{i}")
        lo = hi


def test_standings_stream_keeps_latest_valid_document(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sd = read_table(spark, root, "standings_docs")
    work = new_work_dir(spark, "test-stream-standings")
    # land newest documents first, so older ones arrive late and must change nothing
    _split_by(sd.withColumn("neg", -F.unix_micros(F.col("fetched_at").cast("timestamp"))), "neg", 3,
              f"{work}/landed")
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(f"{work}/landed") for f in fs if f.endswith(".parquet"))
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    for i, f in enumerate(files):
        os.link(f, f"{inbox}/standings_docs-{i}.parquet")
    dcw, tcw = read_table(spark, root, "driver_crosswalk"), read_table(spark, root, "team_crosswalk")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    start_standings_stream(spark, inbox, dcw, tcw, table, checkpoint).awaitTermination()
    start_standings_stream(spark, inbox, dcw, tcw, table, checkpoint).awaitTermination()
    got = current_table(spark, table)
    expected = sx.current_standings(sd, docs.flatten_standings(sd), dcw, tcw)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def _batches(checkpoint):
    return [name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()]


def test_a_backlog_of_standings_files_is_taken_at_once(spark, data_dir):
    given, work = os.path.join(data_dir, "sf0.001"), new_work_dir(spark, "test-stream-backlog")
    read_table(spark, given, "standings_docs").repartition(3).write.parquet(f"{work}/landed")
    crosswalks = [read_table(spark, given, name) for name in ("driver_crosswalk", "team_crosswalk")]
    start_standings_stream(spark, f"{work}/landed", *crosswalks, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    assert _batches(f"{work}/checkpoint") == ["0"]
