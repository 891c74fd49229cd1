"""Mixing, sharding, vectors and components against plain versions, on rows made up for the tests."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from formcast.llm import embeddings, mixing, sharding
from formcast.llm.common import written
from formcast.llm.components import connected_components
from formcast.llm.embeddings import near_duplicate_vectors


def fill(sizes, weights, budget, epochs):
    """Clamp, share the rest, repeat until no source is above its cap."""
    full = set()
    while True:
        left = budget - sum(epochs * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        target = [epochs * s if i in full else left * weights[i] / free for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(target) if t > epochs * sizes[i] + 1e-9} - full
        if not over:
            return target
        full |= over


def test_mix_reaches_water_filled_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(n, "w " * int(rng.integers(0, 60)), ["a", "b", "c", "d", None][int(rng.choice(5, p=[0.5, 0.05, 0.2, 0.2, 0.05]))], "clash") for n in range(3_000)] + [(9_000, None, "a", ""), (9_001, "w " * 5_000, "c", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mixing.mix(docs, (5, 2, 1), 1.5, 2).collect()
    names = ["a", "b", "c", "d", None]
    sizes = [sum((r[1] or "").count("w") for r in rows if r[2] == s) for s in names]
    want = dict(zip(names, fill(sizes, [5, 2, 1, 5, 2], 1.5 * sum(sizes), 2)))
    assert len(found) == len(rows) and all(0 <= r.repeats <= 2 for r in found)
    for name, size in zip(names, sizes):
        own = [r for r in found if r.source == name]
        assert own[0].target == pytest.approx(want[name]) and own[0].source_size == size
        assert abs(sum(r.size * r.repeats for r in own) - want[name]) <= 60
    again = mixing.mix(docs.repartition(7), (5, 2, 1), 1.5, 2).collect()
    assert {(r.doc_id, r.repeats) for r in again} == {(r.doc_id, r.repeats) for r in found}
    taken = mixing.mixed_documents(docs, (5, 2, 1), 1.5, 2)
    assert taken.columns == docs.columns and taken.count() == sum(r.repeats for r in found)
    assert mixing.mix(docs.limit(0), (5, 2, 1), 1.5, 2).count() == 0


def test_shards_are_exact_and_keep_every_row(spark):
    rows = spark.range(0, 10_007, 1, 9).selectExpr("id % 5000 AS key", "'clash' AS slot")
    found = sharding.shuffle_into_shards(rows, 16).collect()
    assert sorted(r.key for r in found) == sorted(n % 5_000 for n in range(10_007))
    by = [sorted(r.slot for r in found if r.shard == s) for s in range(16)]
    assert all(slots == list(range(len(slots))) for slots in by) and {*map(len, by)} == {625, 626}
    assert sharding.shuffle_into_shards(rows.limit(0), 16).count() == 0
    matrix = sharding.communication_matrix([5, 0, 70, 33], 4, 1)
    assert matrix.sum(1).tolist() == [5, 0, 70, 33] and matrix.sum(0).tolist() == [27] * 4


def test_large_draws_follow_the_hypergeometric_law(monkeypatch):
    monkeypatch.setattr(sharding, "NUMPY_TOTAL", 0)
    rng = np.random.default_rng(3)
    for marked, total, n in ((7, 20, 5), (7, 20, 16), (15, 20, 9)):
        law = {k: comb(marked, k) * comb(total - marked, n - k) / comb(total, n) for k in range(max(0, n - total + marked), min(marked, n) + 1)}
        found = Counter(sharding.hypergeometric(rng, marked, total, n) for _ in range(40_000))
        assert set(found) <= set(law) and all(abs(found[k] / 40_000 - p) < 0.012 for k, p in law.items())
    monkeypatch.undo()
    matrix = sharding.communication_matrix([3 * 10**9, 10**6, 2 * 10**9 + 5], 16, 1)
    assert matrix.sum(1).tolist() == [3 * 10**9, 10**6, 2 * 10**9 + 5] and np.ptp(matrix.sum(0)) == 1 and matrix.min() >= 0


def test_sources_of_few_documents_come_near_their_targets(spark):
    rows = [(100 * s + n, "w " * 50, f"s{s}") for s in range(12) for n in range(19)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5, 2, 1), 1.5, 2).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= 25


def test_components_reach_along_chains(spark):
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(301, 400)] + [(500, 500), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(201)} | {n: 300 for n in range(300, 400)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    vectors = [*(centres[rng.integers(40, size=900)] + 0.35 * rng.normal(size=(900, 12))), *[centres[0]] * 50, centres[1] * 1e-200, centres[1] * 1e200]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0] * 3]
    rows = [(n, v if v is None else [None if x is None else float(x) for x in v], "clash") for n, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string"), 0.9, cells=12).collect()}
    unit = np.array(vectors) / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(near, group[None], len(unit)).min(1)
    assert len(found) == len(rows)
    for n in range(len(unit)):
        assert (found[n].n_links, found[n].component_id, found[n].kept) == (near[n].sum() - 1, group[n], group[n] == n)
    assert all(found[n].n_links == 0 and found[n].kept for n in range(len(unit), len(rows)))


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(5)
    rows = []
    for length, count in ((3, 300), (8, 200), (5, 2), (1, 4)):
        rows += [(len(rows) + n, rng.normal(size=length)) for n in range(count)]
        rows.append((len(rows), rows[-1][1] * 3))
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame([(n, v.tolist()) for n, v in rows], "vec_id long, embedding array<double>")).collect()}
    unit = [v / np.linalg.norm(v) for _, v in rows]
    links = [sum(len(u) == len(v) and u @ v >= 0.9 for v in unit) - 1 for u in unit]
    assert [found[n].n_links for n in range(len(rows))] == links and min(links[300], links[501], links[504]) > 0


@pytest.mark.parametrize("cells", [1, 3])
def test_large_blocks_of_vectors_match_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(embeddings, "LEAST_BLOCKS", 1)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 16))[rng.integers(400, size=5_000)] + 0.2 * rng.normal(size=(5_000, 16))
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>"), 0.9, cells=cells).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert [found[n].n_links for n in range(5_000)] == (links.sum(1) - 1).tolist()
    group = np.arange(5_000)
    while (lower := np.where(links, group, 5_000).min(1)).tolist() != group.tolist():
        group = lower
    assert [found[n].component_id for n in range(5_000)] == group.tolist()


def test_vectors_that_do_not_cluster_are_copied_few_times(spark, monkeypatch):
    frames = {}
    keep = lambda df, name: frames.setdefault(name, written(df, name))
    monkeypatch.setattr(embeddings, "written", keep)
    vectors = np.random.default_rng(9).normal(size=(6_000, 64))
    near_duplicate_vectors(spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert frames["placed-vectors"].count() <= 3 * 6_000
