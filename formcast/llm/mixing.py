"""Mixing sources to target weights by capped water-filling, with whole and fractional repetitions.

Each source gets a share of the mix by its weight, but no more than ``epochs`` times its own words; what is cut off
is shared among the others by weight until none is above its cap. A source's documents are then taken as often as the target holds
them whole, and a seeded random part of them once more. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.common import read_table, small_enough, written

#: Documents of one source that are put in order together; a source with more is cut into so many random buckets.
BUCKET_ROWS = 5_000
#: Documents with more than this part of their source's words (under 20 in each) are taken first, then the others fill what is missing.
LARGE = 1 / 20


def _share(draw: Column) -> Column:
    """A signed 64-bit draw as a number from 0 to 1."""
    return (F.shiftright(draw, 11) + F.lit(2.0**52)) / F.lit(2.0**53)


def source_targets(sizes: DataFrame, budget: float, epochs: float) -> DataFrame:
    """Water-filling over (source, weight, source_size): adds ``target``, in total ``budget`` words if the caps allow it.

    With sources in the order of cap / weight, those before the first whose fair share fits under its cap are full.
    """
    cap = F.col("source_size") * epochs
    ranked = sizes.withColumn("_fill", cap / F.col("weight"))
    before = Window.orderBy("_fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("_fill", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.lit(float(budget)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    level = F.when(level <= F.col("_fill"), level)
    ranked = ranked.withColumn("_level", level).withColumn("_level", F.min(F.struct(F.col("_level").isNull().alias("full"), "_fill", F.col("_level").alias("at"))).over(Window.partitionBy())["at"])
    return ranked.withColumn("target", F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap))).drop("_fill", "_level")


def plan_mix(docs: DataFrame, weights: tuple[float, ...], share: float, epochs: float) -> DataFrame:
    """For each source of (source, size, draw): its size and target, and which documents are taken how often.

    Sources in code-point order, null last, get the ``weights`` in turn. Each document is taken ``whole`` times, and once
    more if its ``draw`` is at most ``cut`` or equals ``extra``: documents in random order up to the last that fits, then
    the one whose size comes nearest to what is missing. Large documents come first and have a cut of their own, ``large_cut``: in random order as
    many as come nearest to their part of the target.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), order % len(weights)))
    total = docs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    sources = source_targets(sources, share * total, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(F.lit(0))
    sources = sources.withColumn("whole", whole.cast("int")).withColumn("missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    sources = sources.withColumn("part", F.coalesce(F.try_divide("missing", "source_size"), F.lit(0.0)))
    sources = written(sources.withColumn("buckets", F.ceil(F.col("_docs") / BUCKET_ROWS)), "mix-sources")

    large = F.col("size") > LARGE * F.col("source_size")
    joined = docs.join(small_enough(sources.select(F.col("source").alias("_source"), "source_size", "part", "buckets")), F.col("source").eqNullSafe(F.col("_source")))
    all_large = Window.partitionBy("_source")
    first = joined.where(large).withColumns({"_upto": F.sum("size").over(all_large.orderBy("draw")), "_all": F.sum("size").over(all_large)})
    first = first.where(F.col("_upto") - F.col("size") / 2 <= F.col("part") * F.col("_all"))
    drawn = first.groupBy("_source").agg(F.max("draw").alias("large_cut"), F.max("_upto").alias("_drawn"))
    sources = sources.join(drawn, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = sources.withColumn("missing", F.greatest(F.lit(0.0), F.col("missing") - F.coalesce("_drawn", F.lit(0))))
    sources = written(sources, "mix-sources")
    placed = joined.where(~large).drop("_source").join(small_enough(sources.select(F.col("source").alias("_source"), "missing")), F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("bucket", F.floor(_share(F.col("draw")) * F.col("buckets")))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("_sum"), F.first("missing").alias("missing"))
    upto = F.sum("_sum").over(Window.partitionBy("source").orderBy("bucket"))
    edge = sums.withColumn("_before", upto - F.col("_sum")).where((F.col("_before") <= F.col("missing")) & (F.col("_before") + F.col("_sum") > F.col("missing")))
    edge = edge.select(F.col("source").alias("_edge"), F.col("bucket").alias("_bucket"), "_before")

    last = placed.join(small_enough(edge), F.col("source").eqNullSafe(F.col("_edge")) & (F.col("bucket") == F.col("_bucket")))
    filled = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    last = last.withColumn("_filled", filled).withColumn("_fits", F.col("_filled") <= F.col("missing"))
    left = F.col("missing") - F.coalesce(F.max(F.when(F.col("_fits"), F.col("_filled"))).over(Window.partitionBy("source")), F.col("_before"))
    miss = F.abs(F.col("size") - left)
    last = last.withColumn("_miss", F.when(~F.col("_fits") & (miss < left), miss)).groupBy(F.col("source").alias("_source")).agg(
        F.coalesce(F.max(F.when(F.col("_fits"), F.col("draw"))), F.min("draw") - 1).alias("cut"), F.min(F.when(F.col("_miss").isNotNull(), F.struct("_miss", "draw")))["draw"].alias("extra"))
    found = sources.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
    # Without an edge all that is left is taken.
    return found.select("source", "source_size", "weight", "target", "whole", "large_cut", F.coalesce("cut", F.when(F.col("missing") > 0, F.lit(2**63 - 1))).alias("cut"), "extra")


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, epochs: float, seed: int = 0) -> DataFrame:
    """Add size, source_size, target and ``repeats`` (how often the mix takes the document) to ``docs``.

    ``share`` is the mix's size as a part of all words. Null and empty texts have size 0. A null source is a source of its
    own. Rows that repeat an id are taken alike. The same seed gives the same mix however the rows are partitioned.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    draw = F.xxhash64("doc_id", F.lit(seed))
    plan = written(plan_mix(written(docs.select("source", size.alias("size"), draw.alias("draw")), "mix-sizes"), weights, share, epochs), "mix-plan")
    plan = small_enough(plan.withColumnRenamed("source", "_source").withColumnsRenamed({c: f"_{c}" for c in plan.columns if c != "source"}))
    again = F.when(size > LARGE * F.col("_source_size"), F.col("_draw") <= F.col("_large_cut")).otherwise((F.col("_draw") <= F.col("_cut")) | F.col("_draw").eqNullSafe(F.col("_extra")))
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "repeats")]
    joined = docs.withColumn("_draw", draw).join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(*kept, size.alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                         (F.col("_whole") + F.coalesce(again, F.lit(False)).cast("int")).alias("repeats"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], share: float, epochs: float, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated."""
    mixed = mix(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row")), weights, share, epochs, seed).where("repeats > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to one and a half times their words with weights 5, 2, 1 in turn and two epochs at most."""
    mixed = mix(read_table(spark, root, "documents").select("doc_id", "text", "source"), (5, 2, 1), share=1.5, epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
