"""A uniform shuffle into shards of exact size by a hypergeometric communication matrix.

How many rows each input partition sends to each shard is drawn first, as if all rows had been dealt at random: a
multivariate hypergeometric draw over the places that are left. Each partition then permutes its rows and sends the drawn
numbers, and the rows of each shard are permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.common import read_table, small_enough, written

#: Rows of one shard that are put in order by one task; larger shards are cut into so many random blocks.
BLOCK_ROWS = 5_000
#: numpy draws without replacement from fewer places than this.
NUMPY_TOTAL = 10**9


def hypergeometric(rng: np.random.Generator, marked: int, total: int, n: int) -> int:
    """How many of ``n`` places drawn from ``total`` are among the ``marked`` ones, for totals of any size.

    Above what numpy's generator takes, a draw with replacement is accepted in proportion to how much likelier it is without. ``top`` is where that
    ratio is greatest; from there it falls with each step by a known factor.
    """
    if total < NUMPY_TOTAL:
        return int(rng.hypergeometric(marked, total - marked, n))
    if marked in (0, total) or n == 0:
        return min(marked, n)
    if 2 * n > total:
        return marked - hypergeometric(rng, marked, total, total - n)
    top = marked * (n - 1) // total + 1
    while True:
        found = int(rng.binomial(n, marked / total))
        if found <= marked and n - found <= total - marked:
            steps = np.arange(min(found, top), max(found, top), dtype=np.float64)
            with np.errstate(divide="ignore"):
                fall = np.abs(np.sum(np.log1p(-steps / marked) - np.log1p((steps + 1 - n) / (total - marked))))
            if rng.random() < np.exp(-fall):
                return found


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard. Columns sum to shard sizes that are at most one apart."""
    rng, total = np.random.default_rng(seed), sum(sizes)
    left = np.full(shards, total // shards, np.int64) + (np.arange(shards) < total % shards)
    matrix = np.zeros((len(sizes), shards), np.int64)
    for row, size in enumerate(sizes):
        places = int(left.sum())
        for shard, free in enumerate(left.tolist()):
            matrix[row, shard] = hypergeometric(rng, free, places, size)
            places, size = places - free, size - int(matrix[row, shard])
        left -= matrix[row]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to ``rows``.

    Every row is kept, repeated rows too, and every order is equally likely. The rows are written once with their places, so
    a task that runs again finds the same ones. No rows give no rows. Columns named shard or slot are replaced.
    """
    rows = rows.select(F.struct(*(c for c in rows.columns if c not in ("shard", "slot"))).alias("row"))
    tagged = rows.withColumns({"_order": F.rand(seed), "_again": F.rand(seed + 1)}).sortWithinPartitions("_order")
    tagged = written(tagged.withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}).drop("_order"), "shard-rows")
    spark = rows.sparkSession
    sizes = sorted(map(tuple, tagged.groupBy("_part").count().collect()))
    bounds = communication_matrix([n for _, n in sizes], shards, seed).cumsum(1)
    matrix = spark.createDataFrame([(part, row.tolist()) for (part, _), row in zip(sizes, bounds)], "_part int, _bounds array<long>")
    blocks = max(1, -(-sum(n for _, n in sizes) // (shards * BLOCK_ROWS)))
    shard = F.size(F.filter("_bounds", lambda bound: bound <= F.col("_place")))
    placed = tagged.join(small_enough(matrix), "_part").withColumns({"shard": shard, "_block": F.floor(F.col("_again") * blocks)})
    ahead = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_block").count().select("shard", "_block", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_again", "_part", "_place"))
    placed = placed.withColumn("_within", within).join(small_enough(written(offsets, "shard-offsets")), ["shard", "_block"])
    return placed.select("row.*", "shard", (F.col("_offset") + F.col("_within") - 1).alias("slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shards with counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, 16).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
