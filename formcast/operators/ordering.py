"""Places and running sums in long ordered groups, without bringing a whole group into one task.

Rows are range-partitioned in their order, so a group spreads over as many partitions ("runs") as its size asks for. Each run is counted
by itself, and what came before it in its group is added from a table that has at most one row for each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.plans.storage import stored

#: Rows of a group that one task orders when it looks at neighbouring rows.
BLOCK_ROWS = 100_000


def _with_earlier(rows: DataFrame, group: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add to each of ``sums`` (columns that count within a run) the totals of the group's earlier runs."""
    earlier = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group, "_run").agg(*(F.sum(column).alias(name) for name, column in sums.items()))
    totals = totals.select(*group, "_run", *(F.sum(name).over(earlier).alias(f"_earlier_{name}") for name in sums))
    # Only the first group of a run can have begun before it, so this table stays as small as the number of runs.
    totals = totals.where(F.coalesce(*(f"_earlier_{name}" for name in sums)).isNotNull())
    whole = rows.join(F.broadcast(totals), [*group, "_run"], "left")
    whole = whole.withColumns({name: F.col(name) + F.coalesce(f"_earlier_{name}", F.lit(0)) for name in sums})
    return whole.drop(*(f"_earlier_{name}" for name in sums))


def with_places(rows: DataFrame, group: list[str], order: list[str], name: str = "place") -> DataFrame:
    """Add ``name``, each row's place from 1 within its group, and ``_run``, the partition of the order that it lies in.

    Group columns must not be null; nulls in the order come first. Rows that are equal in the whole order get their places in any order.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("_run", F.spark_partition_id())
    ranged = stored(ranged, "ordered-rows")  # range bounds come from a sample: they must not be drawn again
    place = F.row_number().over(Window.partitionBy(*group, "_run").orderBy(*order)).cast("long")
    return _with_earlier(ranged.withColumn(name, place), group, {name: F.lit(1)})


def with_running_sums(rows: DataFrame, group: list[str], place: str, sums: dict[str, Column]) -> DataFrame:
    """Add running sums of whole numbers, up to and including each row, to rows that have a ``place`` and ``_run``."""
    upto = Window.partitionBy(*group, "_run").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    return _with_earlier(rows.withColumns({name: F.sum(column).over(upto) for name, column in sums.items()}), group, sums)


def over_neighbours(rows: DataFrame, group: list[str], place: str, back: int, name: str, value) -> DataFrame:
    """Add ``name``: ``value`` (an aggregate column) over each row and the ``back`` rows before it in the group.

    ``place`` numbers the rows of a group from 1 without gaps. They are dealt to blocks of that order, and each block also gets the last rows of the
    one before, so a long group is spread over many tasks.
    """
    at = F.col(place) - 1
    blocks = F.array_distinct(F.array(F.floor(at / BLOCK_ROWS), F.floor((at + back) / BLOCK_ROWS)))
    dealt = rows.withColumn("_block", F.explode(blocks))
    near = Window.partitionBy(*group, "_block").orderBy(place).rowsBetween(-back, 0)
    return dealt.withColumn(name, value.over(near)).where(F.col("_block") == F.floor(at / BLOCK_ROWS)).drop("_block")
