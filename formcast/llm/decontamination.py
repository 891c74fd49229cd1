"""Finding benchmark items that leaked into training documents, by spaced-seed hashing.

A spaced seed hashes the words at a few fixed places of a short window and ignores those between, so a changed word
at an ignored place does not hide a match. The seeds below find every stretch of 14 words with two words replaced. Hashes of all
places in all documents are joined with those of the benchmark; each hit is then verified by laying the whole item
along the document, where an agreeing word counts one and a differing word takes one off. Hits that only go on from one at the word before are
skipped, so a copied passage is laid along once, however long it is. Items shorter than the seeds must stand in the document whole.

Only built-in functions are used. The benchmark's hashes are broadcast in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import read_table, rolling_hashes, small_enough, split_words, written

#: Places that each seed reads, as offsets from the start of its window of eight words.
SEEDS = ((0, 1, 2, 4, 7), (0, 3, 5, 6, 7))
WINDOW = 8
#: Agreeing words less differing ones that a stretch must reach; an item with fewer words must agree in all.
LEAST_OVERLAP = 10
#: Hashes that are broadcast at once, about 100 MB.
BLOCK_ROWS = 2_000_000

_SEPARATORS = r"[^\p{L}\p{N}]"


def _overlap(one: Column, other: Column) -> Column:
    """The best stretch of two aligned word arrays: agreeing words less differing ones."""
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(state: Column, same: Column) -> Column:
        run = F.greatest(F.lit(0), state["run"] + F.when(same, 1).otherwise(-1))
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), start, step, lambda state: state["best"])


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, overlap, place) for each document that holds a passage of a benchmark item.

    ``overlap`` is the number of agreeing less differing words in the best stretch, ``place`` the word where the item
    would begin in the document. Null and empty texts match nothing. Items of fewer than eight words match where all their words stand in a row. Rows that
    repeat an id count as one document or item.
    """
    items = written(benchmark.select("item_id", split_words(F.col("text"), _SEPARATORS).alias("words")).where(F.size("words") > 0), "benchmark-items")
    sized = items.withColumn("item_size", F.size("words"))
    words = docs.select("doc_id", split_words(F.col("text"), _SEPARATORS).alias("words"))
    short = sorted(n for n, in sized.where(F.col("item_size") < WINDOW).select("item_size").distinct().collect())
    hits = [_all_hits(words, sized.where(F.col("item_size") >= WINDOW), SEEDS)]
    hits += [_all_hits(words, sized.where(F.col("item_size") == n), (tuple(range(n)),)) for n in short]
    hits = reduce(DataFrame.unionByName, hits)
    item = small_enough(items.select("item_id", F.col("words").alias("item_words")))
    first = F.greatest(F.lit(0), -F.col("start"))
    overlap = _overlap(F.col("stretch"), F.slice("item_words", first + 1, F.greatest(F.lit(0), F.size("stretch"))))
    found = hits.join(item, "item_id").withColumn("overlap", overlap)
    found = found.where(F.col("overlap") >= F.least(F.lit(LEAST_OVERLAP), F.size("item_words")))
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.min("start").alias("place"))


def _all_hits(words: DataFrame, items: DataFrame, shapes: tuple[tuple[int, ...], ...]) -> DataFrame:
    before = F.array(*_hashes_before(shapes))
    seeds = rolling_hashes(items, *shapes).select("hash", "item_id", F.col("place").alias("item_place"), "item_size", F.when(F.col("place") > 0, before).alias("item_before"))
    seeds = written(seeds.distinct(), "benchmark-seeds")
    blocks = max(1, -(-seeds.count() // BLOCK_ROWS))
    return reduce(DataFrame.unionByName, (_hits(words, seeds.where(F.pmod("hash", F.lit(blocks)) == b), shapes) for b in range(blocks)))


def _hashes_before(shapes: tuple[tuple[int, ...], ...]) -> list[Column]:
    """Hashes of the words one place before ``place``."""
    return [F.xxhash64(F.lit(n), *(F.get("words", F.col("place") - 1 + offset) for offset in shape)) for n, shape in enumerate(shapes)]


def _hits(words: DataFrame, seeds: DataFrame, shapes: tuple[tuple[int, ...], ...]) -> DataFrame:
    """Hits of one block of seeds, each with the stretch of the document that the item would cover.

    Explode, join and slice run in one generated loop, so a document's words are copied for its hits only.
    """
    start = F.col("place") - F.col("item_place")
    stretch = F.slice("words", F.greatest(F.lit(0), start) + 1, F.col("item_size") + F.least(F.lit(0), start))
    goes_on = (F.col("place") > 0) & F.col("item_before").isNotNull() & reduce(
        Column.__or__, (F.get("item_before", F.lit(n)) == before for n, before in enumerate(_hashes_before(shapes))))
    hits = rolling_hashes(words, *shapes).join(F.broadcast(seeds), "hash").where(~F.coalesce(goes_on, F.lit(False)))
    return hits.select("doc_id", "item_id", start.alias("start"), stretch.alias("stretch"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    found = written(find_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(small_enough(found), "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with a passage of the benchmark, and the items that it holds."""
    return find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
