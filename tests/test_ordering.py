"""Places and running sums across partitions of the order, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from formcast.operators import ordering
from formcast.operators.ordering import over_neighbours, with_places, with_running_sums


@pytest.fixture
def many_partitions(spark):
    """Keep small partitions apart, as large ones would be."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_places_and_sums_run_on_across_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [("long" if n % 5 else f"short {n % 40}", n if n % 7 else None, rng.randrange(100)) for n in range(3_000)]
    rng.shuffle(rows)
    placed = with_places(spark.createDataFrame(rows, "name string, at long, amount long").repartition(6), ["name"], ["at", "amount"])
    found = with_running_sums(placed, ["name"], "place", {"total": F.col("amount")}).collect()
    assert len({r._run for r in found if r.name == "long"}) > 2 and len(found) == len(rows)
    for name in {r[0] for r in rows}:
        want, total = sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0, r[2])), 0
        own = sorted((r for r in found if r.name == name), key=lambda r: r.place)
        assert [(r.at, r.amount) for r in own] == [r[1:] for r in want] and [r.place for r in own] == list(range(1, len(want) + 1))
        for row in own:
            total += row.amount
            assert row.total == total


def test_neighbours_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 7)
    rows = [("a", n + 1, float(n * n % 11)) for n in range(40)] + [("b", n + 1, 1.0) for n in range(3)]
    found = over_neighbours(spark.createDataFrame(rows, "name string, place long, x double"), ["name"], "place", 4, "mean", F.avg("x")).collect()
    own = {r[:2]: r[2] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        near = [own[r.name, p] for p in range(r.place - 4, r.place + 1) if (r.name, p) in own]
        assert r["mean"] == pytest.approx(sum(near) / len(near))
