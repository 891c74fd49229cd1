"""Near-duplicate texts by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most ``distance`` bits are found without comparing all of them. The bits are
grouped into a few parts, correlated bits together. If the thresholds of the parts sum to ``distance - parts + 1``, a
linked pair agrees within its threshold in at least one part. Each fingerprint gets the cheapest such thresholds, chosen by
dynamic programming on estimated candidate counts; it then probes a table of all part values with every value within
the threshold, and the join checks the full distance.

Equal fingerprints are merged first, and fingerprints near the most frequent one of their part value are joined to it at
once. The search then only looks for links between different groups, so large groups of copies yield no table of all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import MIX, read_table, small_enough, text_slices, written
from formcast.llm.components import connected_components

PARTS = 3
_ESTIMATE_BITS = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of the shingles' XXH64 values set it.

    Words stand between ASCII white space, A-Z count as a-z. Fewer words than ``shingle`` are one shingle; none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 65_536):
        ones += np.unpackbits(hashes[first : first + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs``; a null text counts as empty."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in text_slices(batches):
            raw, at = data.tobytes(), at.tolist()
            found = np.array([fingerprint(raw[a:b], shingle) for a, b in zip(at, at[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    """One column for each bit, the lowest first."""
    return np.unpackbits(values.view(np.uint64).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_groups(distinct: DataFrame, parts: int) -> list[int]:
    """Masks of ``parts`` nearly equal groups of bits, filled greedily with the bits that correlate most in all fingerprints."""

    def products(batches):
        total = np.zeros((65, 65))
        for batch in batches:
            for first in range(0, batch.num_rows, 65_536):
                x = np.c_[_bits(batch.column(0).to_numpy()[first : first + 65_536]), np.ones(min(65_536, batch.num_rows - first))].astype(np.float32)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(65 * 65)), pa.array(total.ravel())], names=["cell", "n"])

    total = np.zeros(65 * 65)
    for cell, n in distinct.select("fingerprint").mapInArrow(products, "cell long, n double").groupBy("cell").sum("n").collect():
        total[cell] = n
    total = total.reshape(65, 65)
    share = total[:64, 64] / max(1, total[64, 64])
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(total[:64, :64] / max(1, total[64, 64]) - np.outer(share, share)) / np.outer(spread, spread)
    left, masks = list(range(64)), []
    for part in range(parts):
        group = [left.pop(0)]
        while len(group) < (64 * (part + 1)) // parts - (64 * part) // parts:
            group.append(left.pop(int(np.argmax(related[np.ix_(group, left)].sum(0)))))
        masks.append(sum(1 << b for b in group))
    return masks


def _bucket(values: np.ndarray) -> np.ndarray:
    return ((values * MIX) >> np.uint64(64 - _ESTIMATE_BITS)).astype(np.int64)


def _flips(mask: int, most: int) -> list[np.ndarray]:
    """For each number of bits up to ``most``, what to XOR a value with to change so many bits inside the mask."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    return [np.array([sum(c) for c in combinations(bits, k)], np.uint64) for k in range(most + 1)]


def allocate(costs: np.ndarray, total: int) -> np.ndarray:
    """Thresholds with the least summed cost. ``costs[row, part, t + 1]`` is that of threshold t, from -1 (no probe) on."""
    rows, parts, levels = costs.shape
    best = {0: (np.zeros(rows), np.zeros((rows, 0), np.int64))}
    for part in range(parts):
        grown: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, levels - 1):
                now = cost + costs[:, part, t + 1]
                path = np.c_[chosen, np.full(rows, t)]
                if spent + t in grown:
                    old, kept = grown[spent + t]
                    less = now < old
                    grown[spent + t] = np.where(less, now, old), np.where(less[:, None], path, kept)
                else:
                    grown[spent + t] = now, path
        best = grown
    return best[total][1]


def _links(distinct: DataFrame, distance: int, parts: int) -> DataFrame:
    """Edges (a, b) between nodes whose fingerprints differ in at most ``distance`` bits, enough to connect all that link.

    ``distinct`` has one row for each fingerprint: fingerprint, node and the number of its documents.
    """
    masks = bit_groups(distinct, parts)
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    values = [F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))).alias("value")) for i, m in enumerate(masks)]
    table = distinct.select("*", F.explode(F.array(*values)).alias("at")).select("at.*", "fingerprint", "node", "n")
    centre = table.groupBy("part", "value").agg(F.max(F.struct("n", "fingerprint", "node")).alias("c"))
    stars = table.join(centre.select("part", "value", F.col("c.fingerprint").alias("other"), F.col("c.node").alias("b")), ["part", "value"])
    stars = written(stars.where(near & (F.col("node") != F.col("b"))).select(F.col("node").alias("a"), "b").distinct(), "stars")
    group = connected_components(stars)
    grouped = written(distinct.join(group, "node", "left").select("fingerprint", "node", F.coalesce("component", "node").alias("group")), "grouped")

    spend = distance - parts + 1
    most = max(0, min(spend + 1, 2)) if parts > 1 else spend
    flips = [_flips(m, most) for m in masks]
    sizes = np.zeros((parts, 1 << _ESTIMATE_BITS))

    def buckets(batches):
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for i, m in enumerate(masks):
                at, n = np.unique(_bucket(found & np.uint64(m)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i)), pa.array(at), pa.array(n)], names=["part", "bucket", "n"])

    for part, bucket, n in grouped.select("fingerprint").mapInArrow(buckets, "part long, bucket long, n long").groupBy("part", "bucket").sum("n").collect():
        sizes[part, bucket] = n

    def probe(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 20_000):
                rows = batch.slice(first, 20_000)
                found = rows.column(0).to_numpy().view(np.uint64)
                costs = np.zeros((len(found), parts, most + 2))
                for i, m in enumerate(masks):
                    own = found & np.uint64(m)
                    for t in range(min(most, 1) + 1):  # candidates, and a unit for each probe
                        for flip in flips[i][t]:
                            costs[:, i, t + 1] += 1 + sizes[i][_bucket(own ^ flip)]
                        costs[:, i, t + 1] += costs[:, i, t] if t else 0
                    for t in range(2, most + 1):
                        costs[:, i, t + 1] = costs[:, i, t] * len(flips[i][t]) / len(flips[i][t - 1])
                chosen = allocate(costs, spend)
                for i, m in enumerate(masks):
                    for t in range(most + 1):
                        at = np.flatnonzero(chosen[:, i] >= t)
                        if len(at):
                            value = ((found[at] & np.uint64(m))[:, None] ^ flips[i][t]).ravel()
                            again = np.repeat(at, len(flips[i][t]))
                            taken = rows.take(pa.array(again))
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(again), i, np.int32)), pa.array(value.view(np.int64)), taken.column(0), taken.column(1)], names=["part", "value", "other", "other_group"])

    probes = grouped.select("fingerprint", "group").mapInArrow(probe, "part int, value long, other long, other_group long")
    table = grouped.select("fingerprint", "group", F.explode(F.array(*values)).alias("at")).select("at.*", "fingerprint", "group")
    across = probes.join(table, (probes.part == table.part) & (probes.value == table.value) & (F.col("group") < F.col("other_group")) & near)
    return stars.union(across.select(F.col("group").alias("a"), F.col("other_group").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int, distance: int, parts: int = PARTS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the component is the smallest doc_id
    that links reach. Texts without words have fingerprint zero and link like any other. Rows that repeat an id count as one node.
    """
    parts = min(parts, distance + 1)
    each = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(each.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "distinct-fingerprints")
    # Two fingerprints can share a node only when rows repeat an id; that id links them.
    group = connected_components(_links(distinct, distance, parts))
    found = distinct.join(group, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return each.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, that with the smallest doc_id."""
    found = near_duplicates(docs, shingle, distance)
    dropped = written(found.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(small_enough(dropped), "doc_id", "left_anti").select(*docs.columns)


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
