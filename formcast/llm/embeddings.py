"""Near-duplicate vectors by spherical k-means and blocked cosine products.

Each vector belongs to the cell of its nearest centre. Two close vectors can lie on both sides of a border, but then at
least one of them is within half their greatest distance of the plane between the two centres. Vectors so near a border also visit the cell behind
it, which makes the search exact: every pair at or above the threshold meets in a cell, and is counted in one only.

Equal vectors are merged first. Cells are compared in blocks of bounded size, so a crowded cell is spread over many tasks, and a block returns
link counts and edges of linked vectors instead of its pairs. A vector is sent once to each cell and block that it meets, so cells and blocks are as
large as memory allows: where vectors hardly cluster, most of them lie near most borders, and more cells would only mean more copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import read_table, written
from formcast.llm.components import connected_components

#: Vectors that the centres are fitted to; all vectors are assigned to them.
SAMPLE_ROWS = 20_000
#: Vector components that a cell holds on average at most, and rows that are multiplied at once. A block takes up to twice as many
#: of a cell's own vectors, and four times as many visitors.
BLOCK_VALUES = 4 << 20
TILE_ROWS = 2_048
#: Blocks that the vectors are dealt to at least, while each still fills a tile.
LEAST_BLOCKS = 8


def fit_centres(sample: np.ndarray, cells: int, turns: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the summed cosine. Empty cells keep their centre."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)].copy()
    for _ in range(turns):
        home = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _unit(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # keeps the squares of very large and small values finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _place(centres: dict[int, np.ndarray], margin: float):
    """Send each vector to its own cell, with the cells that it visits, and to those cells. Each length of vectors has centres of its own, or one cell."""
    apart = {length: np.maximum(np.linalg.norm(found[:, None] - found[None], axis=2), 1e-12) for length, found in centres.items()}

    def by_length(whole: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        lengths = whole.column("length").to_numpy()
        for length in np.unique(lengths).tolist():
            rows = whole.filter(pa.array(lengths == length))
            for first in range(0, rows.num_rows, 4_096):
                yield length, rows.slice(first, 4_096)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for length, batch in by_length(whole):
                known = length in centres
                near = _unit(batch.column("embedding")) @ centres[length].T if known else np.zeros((batch.num_rows, 1))
                home = near.argmax(1)
                visits = (near[np.arange(len(home)), home][:, None] - near) / (apart[length][home] if known else 1) <= margin
                visits[np.arange(len(home)), home] = False
                row, cell = np.nonzero(visits)
                lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(home) + 1)).astype(np.int32), cell.astype(np.int32))
                none = pa.ListArray.from_arrays(np.zeros(len(row) + 1, np.int32), np.zeros(0, np.int32))
                for rows, cells, seen in ((np.arange(len(home)), home, lists), (row, cell, none)):
                    taken = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cells.astype(np.int32)), pa.array(home[rows].astype(np.int32)), seen], names=["node", "n", "embedding", "length", "cell", "home", "visits"])

    return place


def _compare(threshold: float, cells: int):
    """Links between the two sides of a block: for each linked vector its number of links and vectors that it is connected to."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side, itself = table["side"].to_numpy(), table["own"][0].as_py()
        column = lambda name: table[name].to_numpy()
        node, n, home, cell = column("node"), column("n"), column("home"), table["cell"][0].as_py()
        vectors, visits = table["embedding"].chunk(0), table["visits"].chunk(0)
        tiles = lambda rows: [rows[at : at + TILE_ROWS] for at in range(0, len(rows), TILE_ROWS)]
        left = tiles(np.flatnonzero(side == 0))
        right = left if itself else tiles(np.flatnonzero(side == 1))
        pairs = ((mine, others, itself and i == j) for i, mine in enumerate(left) for j, others in enumerate(right) if not itself or i <= j)
        return pa.concat_tables([linked(*pair, itself, node, n, home, cell, vectors, visits) for pair in pairs] or [pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "to")})])

    def linked(mine, others, first, itself, node, n, home, cell, vectors, visits) -> pa.Table:
        hits = _unit(vectors.take(pa.array(mine))) @ _unit(vectors.take(pa.array(others))).T >= threshold
        if first:  # a tile with itself: each pair once from both sides
            np.fill_diagonal(hits, False)
        elif not itself:
            seen = np.zeros((len(mine), cells), bool)
            lists = visits.take(pa.array(mine))
            seen[np.repeat(np.arange(len(mine)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = True
            behind = home[others]
            hits &= ~(seen[:, behind] & (behind > cell)[None])  # such a pair also meets in the other's cell and counts there
        rows, cols = np.flatnonzero(hits.any(1)), np.flatnonzero(hits.any(0))
        hits = hits[np.ix_(rows, cols)]
        left, right = mine[rows], others[cols]
        counts = [hits @ n[right], hits.T @ n[left]]
        far = np.iinfo(np.int64).max
        one, two = node[left].copy(), node[right].copy()
        while True:  # the smallest vector that each is connected to within the block
            new_two = np.minimum(two, np.where(hits, one[:, None], far).min(0, initial=far))
            new_one = np.minimum(one, np.where(hits, new_two[None], far).min(1, initial=far))
            if (new_one == one).all() and (new_two == two).all():
                break
            one, two = new_one, new_two
        ends = slice(0, 1) if first else slice(0, 2)
        joined = lambda parts: np.concatenate(parts[ends]).astype(np.int64)
        return pa.table({"node": joined([node[left], node[right]]), "links": joined(counts), "to": joined([one, two])})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, cells: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Vectors with a cosine of at least ``threshold`` are linked. The component is the smallest vec_id that links reach, and
    its vector is the one that is kept. Null, empty and zero vectors and those with null or non-finite parts link with nothing. Vectors
    link with others of their length only. Rows that repeat an id count as one node.
    """
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"  # single precision is exact in both, and half as large
    vectors = vectors.select("vec_id", F.col("embedding").cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    distinct = sound.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n"))
    distinct = written(distinct.select("node", "n", "embedding", F.size("embedding").alias("length")), "distinct-vectors")
    total = distinct.count()
    if not total:
        return alone
    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(total)) < SAMPLE_ROWS).limit(2 * SAMPLE_ROWS).toArrow() if total > SAMPLE_ROWS else distinct.toArrow()
    share, centres = max(TILE_ROWS, -(-total // LEAST_BLOCKS)), {}
    for length in sample["length"].unique().to_pylist():
        own = sample.filter(pc.equal(sample["length"], length))["embedding"].combine_chunks()
        expected = total * len(own) / sample.num_rows
        centres[length] = fit_centres(_unit(own), cells or max(1, min(4_096, round(expected / min(share, max(1, BLOCK_VALUES // length))))))
    margin = (2 - 2 * threshold) ** 0.5 / 2 + 1e-9
    schema = f"node long, n long, embedding {kind}, length int, cell int, home int, visits array<int>"
    placed = written(distinct.mapInArrow(_place(centres, margin), schema), "placed-vectors")

    # Blocks of a cell: its own vectors against each other, and against its visitors.
    own = F.col("cell") == F.col("home")
    rows = F.least(F.lit(share), F.greatest(F.lit(1), F.floor(F.lit(BLOCK_VALUES) / F.col("length"))))
    sizes = placed.groupBy("length", "cell").agg(F.ceil(F.count(F.when(own, 1)) / (2 * rows)).alias("_own"), F.ceil(F.count(F.when(~own, 1)) / (4 * rows)).alias("_guests"))
    placed = placed.join(F.broadcast(sizes), ["length", "cell"]).withColumn("_block", F.pmod(F.xxhash64("node", F.lit(1)), F.when(own, F.col("_own")).otherwise(F.col("_guests"))))
    pair = lambda a, b, side: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"), F.lit(side).alias("side"))
    block, guests = F.col("_block"), F.col("_guests")
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    with_own = F.transform(upto(F.col("_own")), lambda other: pair(F.least(block, other), F.greatest(block, other), 0).withField("side", (other < block).cast("int")))
    with_guests = F.transform(upto(guests), lambda guest: pair(block, -1 - guest, 0))
    as_guest = F.transform(upto(F.col("_own")), lambda host: pair(host, -1 - block, 1))
    dealt = placed.select("*", F.explode(F.when(own, F.concat(with_own, with_guests)).otherwise(as_guest)).alias("at"))
    dealt = dealt.select("length", "cell", "home", "visits", "node", "n", "embedding", F.col("at.a").alias("a"), F.col("at.b").alias("b"), F.col("at.side").alias("side"), (F.col("at.a") == F.col("at.b")).alias("own"))
    links = written(dealt.groupBy("length", "cell", "a", "b").applyInArrow(_compare(threshold, max(map(len, centres.values()))), "node long, links long, to long"), "vector-links")

    group = connected_components(links.select(F.col("node").alias("a"), F.col("to").alias("b")))
    counted = distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(group, "node", "left")
    found = counted.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    whole = vectors.join(found, "embedding", "left")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"), (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def group_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link counts and groups of all vectors with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
