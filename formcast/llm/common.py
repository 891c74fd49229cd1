"""Helpers shared by the training-data operators: table access, staged tables and byte-level text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.plans.storage import new_work_dir

#: Text bytes handled at once inside a task; working arrays are a few dozen times as large.
SLICE_BYTES = 2 << 20

#: Most rows of a (long) id table that are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

#: ASCII lower-casing as a lookup table; bytes of other characters stay as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: An odd multiplier that spreads keys over the high bits.
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read back: cuts lineage, survives lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_bucket(column: Column, buckets: int) -> Column:
    """crc32 of a value's text modulo ``buckets``: a stable split that any tool can reproduce."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % buckets


def small_enough(ids: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a counted table of narrow rows for broadcast when it is within the bound, else leave the join to Spark."""
    return F.broadcast(ids) if ids.count() <= rows else ids


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column in one array, and where each row starts (one more entry than rows). Null is empty."""
    column = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of whole rows of about ``limit`` text bytes, with their bytes and row starts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
            yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last


def split_words(text: Column, separators: str) -> Column:
    """Lower-case words of a text between runs of separators (a regular expression for one); null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), f"{separators}+"), "")


def rolling_hashes(rows: DataFrame, *seeds: tuple[int, ...]) -> DataFrame:
    """One row for each ``place`` in the array ``words`` and each seed: a ``hash`` of the words at the seed's offsets from there.

    The hashes are made in the generated loop that explodes the words, so nothing is built up for each document. The outer
    explode keeps Spark from testing the array's size first, by an expression that splits the text once more.
    """
    placed = rows.select("*", F.posexplode_outer("words").alias("place", "_word")).drop("_word")
    placed = placed.where(F.col("place") + max(s[-1] for s in seeds) < F.size("words"))
    hashes = [F.xxhash64(F.lit(n), *(F.get("words", F.col("place") + offset) for offset in seed)) for n, seed in enumerate(seeds)]
    return placed.select("*", F.explode(F.array(*hashes)).alias("hash")) if len(seeds) > 1 else placed.withColumn("hash", hashes[0])


#: Random weights of byte values and of places for hashing words.
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD1342543DE82EF95)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
#: Word keys have the top bit set; the lowest but one stands for the end of a text.
FIRST_WORD_KEY, _END = np.uint64(1 << 63), np.uint64((1 << 63) + 1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(0, n - 1), base)])[:n]


def word_keys(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys (top bit set) of the words between white space, and of each text's end; and the row of each key."""
    rows = len(at) - 1
    letter = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.r_[False, letter[:-1]]
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.r_[letter[1:], False]
    after[at[1:][at[1:] > 0] - 1] = False
    first, last = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * _powers(_STEP, len(data)), dtype=np.uint64)]
    keys = (sums[last] - sums[first]) * _powers(_STEP_BACK, len(data) + 1)[first]
    keys = ((keys ^ (keys >> np.uint64(29))) * MIX) | FIRST_WORD_KEY
    row = np.searchsorted(at, first, side="right") - 1
    return np.r_[keys, np.full(rows, _END)], np.r_[row, np.arange(rows)]
