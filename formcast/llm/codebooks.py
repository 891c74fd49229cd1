"""Compression of vectors to short codes, one byte for each part, with codebooks fitted by k-means under adaptive distance bounds.

A vector is cut into equal parts, and every part is replaced by the index of the nearest entry of its position's codebook. Entries move
little between turns, so most parts keep their entry without a search: with each part are kept its closest other entries, a lower bound of
the distance to each of them, and one more bound for all the rest. The bounds shrink by what the entries moved. Only entries whose bound
is not above the distance to the present one are compared, in whole numbers; where the last bound fails, all are. How many entries
are kept adapts to how many the turn before had to compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.llm.common import read_table, small_enough, text_bytes, written

#: Vectors handled at once inside a task.
BATCH_ROWS = 2_048

#: Share of vectors whose comparisons the next turn's kept entries should cover.
COVERED = 0.95

#: Bounds are stored in single precision, a little too low, so that rounding never hides a closer entry.
_LOWER, _HIGHER = 1 - 1e-6, 1 + 1e-9


def whole_parts(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Components as floor(scale * x), cut into parts: (rows, parts, width). Zeros fill up the last part.

    The numbers are kept as floats, in which sums of squares of this size are exact.
    """
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    length = len(flat) // max(1, len(column))
    width = -(-length // parts)
    if len(flat) and np.abs(flat).max() ** 2 * 4 * max(1, length) >= 2**53:
        raise ValueError("components are too large for exact distances; use a smaller scale")
    whole = np.zeros((len(column), parts * width))
    whole[:, :length] = flat.reshape(len(column), length)
    return whole.reshape(len(column), parts, width)


class PartState:
    """Entry of each part, its closest others in order, and lower bounds of their distances; the last bound is for all the rest."""

    def __init__(self, own: np.ndarray, near: np.ndarray, bounds: np.ndarray):
        self.own, self.near, self.bounds = own, near, bounds

    @classmethod
    def search(cls, x: np.ndarray, part: np.ndarray, books: np.ndarray, kept: int) -> PartState:
        """Compare parts (rows, width) with all entries of their codebooks."""
        own, near = np.zeros(len(x), np.uint8), np.zeros((len(x), kept), np.uint8)
        bounds = np.full((len(x), kept + 1), np.inf, np.float32)
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            far = (x[rows] ** 2).sum(1)[:, None] + (books[p] ** 2).sum(1) - 2 * x[rows] @ books[p].T
            order = np.argsort(far, axis=1, kind="stable")  # ties go to the lower index
            own[rows], near[rows] = order[:, 0], order[:, 1 : kept + 1]
            behind = np.take_along_axis(far, order[:, 1 : kept + 2], 1)
            bounds[rows, : behind.shape[1]] = np.sqrt(behind) * _LOWER
        return cls(own, near, bounds)

    def follow(self, x: np.ndarray, part: np.ndarray, books: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Update the state after the entries have moved. Returns how many kept bounds each part had to look behind."""
        kept = self.near.shape[1]
        shift = np.c_[moved[part[:, None], self.near], moved.max(1)[part]]
        self.bounds = np.minimum.accumulate((self.bounds - shift)[:, ::-1], axis=1)[:, ::-1].astype(np.float32)
        distance = np.sqrt(((x - books[part, self.own]) ** 2).sum(1)) * _HIGHER
        unsure = (self.bounds * _LOWER <= distance[:, None]).sum(1)
        lost = np.flatnonzero(unsure > kept)
        if len(lost):
            found = self.search(x[lost], part[lost], books, kept)
            self.own[lost], self.near[lost], self.bounds[lost] = found.own, found.near, found.bounds
        some = np.flatnonzero((unsure > 0) & (unsure <= kept))
        if len(some):
            width = unsure[some].max()
            entries = np.c_[self.own[some], self.near[some, :width]]
            far = ((x[some][:, None] - books[part[some][:, None], entries]) ** 2).sum(2)
            order = np.lexsort((entries, far), axis=1)
            entries, far = np.take_along_axis(entries, order, 1), np.take_along_axis(far, order, 1)
            self.own[some], self.near[some, :width] = entries[:, 0], entries[:, 1:]
            self.bounds[some, :width] = np.sqrt(far[:, 1:]) * _LOWER
        return unsure


def _turn(books: np.ndarray, before: np.ndarray | None, scale: int, kept: int, last: bool):
    """Assign every part to its nearest entry: all are searched in the first turn, later ones follow the state of the turn before."""
    parts = len(books)
    moved = None if before is None else np.sqrt(((books - before) ** 2).sum(2)) * _HIGHER
    packed = lambda rows: pa.array([row.tobytes() for row in rows], pa.binary())

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                vectors = whole_parts(batch.column("_vector"), parts, scale)
                x, part = vectors.reshape(len(vectors) * parts, -1) if vectors.size else np.zeros((len(vectors) * parts, 0)), np.tile(np.arange(parts), len(vectors))
                if moved is None:
                    state, unsure = PartState.search(x, part, books, kept), np.zeros(len(x), int)
                else:
                    read = lambda name, kind: text_bytes(batch.column(name))[0].view(kind).reshape(len(x), -1)
                    near, bounds = read("_near", np.uint8), read("_bounds", np.float32)
                    # Dropped entries go to the last bound, which is then the least of theirs.
                    bounds = np.c_[bounds[:, :kept], bounds[:, kept:].min(1)]
                    state = PartState(read("_own", np.uint8)[:, 0].copy(), near[:, :kept].copy(), bounds)
                    unsure = state.follow(x, part, books, moved)
                own = state.own.reshape(-1, parts)
                names, columns = ["_row", "_own"], [batch.column("_row"), packed(own)]
                if last:
                    error = ((x - books[part, state.own]) ** 2).sum(1).reshape(-1, parts).sum(1)
                    names, columns = [*names, "_error"], [*columns, pa.array(error.astype(np.int64))]
                else:
                    columns += [batch.column("_vector"), packed(state.near.reshape(len(own), -1)), packed(state.bounds.reshape(len(own), -1))]
                    columns += [pa.array(np.where(unsure > kept, 0, unsure).reshape(-1, parts).max(1).astype(np.int32))]
                    names += ["_vector", "_near", "_bounds", "_unsure"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return assign


def _totals(shape: tuple[int, int, int], scale: int):
    """Sums and number of the parts of each entry, one set of rows for each task."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = shape
        sums, n = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            own = text_bytes(batch.column("_own"))[0].reshape(-1, parts) + np.arange(parts) * entries
            np.add.at(sums, own.ravel(), whole_parts(batch.column("_vector"), parts, scale).astype(np.int64).reshape(own.size, width))
            n += np.bincount(own.ravel(), minlength=len(n))
        used = np.flatnonzero(n)
        place = np.repeat(used, width + 1) * (width + 1) + np.tile(np.arange(width + 1), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.c_[sums, n][used].ravel())], names=["place", "total"])

    return add


def _fit(rows: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors of one length, and the codebooks (part, entry, component)."""
    first = rows.orderBy(F.col("_row.vec_id").asc_nulls_last(), "_vector").limit(entries).select("_vector").toArrow()
    books, before = whole_parts(first["_vector"].combine_chunks(), parts, scale).transpose(1, 0, 2).copy(), None
    shape, most = books.shape, min(max(1, entries // 4), books.shape[1] - 1)
    row, kept = T.StructField("_row", rows.schema["_row"].dataType), most
    binary = lambda *names: [T.StructField(name, T.BinaryType()) for name in names]
    schema = T.StructType([row, *binary("_own"), rows.schema["_vector"], *binary("_near", "_bounds"), T.StructField("_unsure", T.IntegerType())])
    for turn in range(rounds):
        rows = written(rows.mapInArrow(_turn(books, before, scale, kept, False), schema), "vector-codes")
        sums = np.zeros((shape[0] * shape[1], shape[2] + 1), np.int64)
        for place, total in rows.mapInArrow(_totals(shape, scale), "place long, total long").groupBy("place").agg(F.sum("total")).collect():
            sums.ravel()[place] = total
        if turn:
            used = rows.agg(F.percentile_approx("_unsure", COVERED)).first()[0]
            kept = min(kept, max(used, entries // 8, 1))
        n = sums[:, -1:]
        before, books = books, np.where(n > 0, sums[:, :-1] // np.maximum(n, 1), books.reshape(len(sums), -1)).reshape(shape).astype(np.float64)
    schema = T.StructType([row, *binary("_own"), T.StructField("_error", T.LongType())])
    return rows.mapInArrow(_turn(books, before, scale, kept, True), schema), books.astype(np.int64)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, DataFrame]:
    """Codes for all ``vectors`` (vec_id, embedding, any others), and the codebooks that decode them.

    The first frame has the columns of ``vectors`` without the embedding, and ``dimensions``, ``code`` (one byte for each part) and ``error``, the
    squared distance to what the code stands for, in components of floor(scale * x). The second has one row for each ``dimensions``,
    ``part`` and ``entry``, with its ``components``. Codebooks start from the vectors with the smallest vec_id.

    Vectors that are null or hold null or non-finite components are left out. Vectors of each length have codebooks of their own, and
    zeros fill up lengths that the parts do not divide. Repeated rows count as often as they occur, ties go to the lower entry, and no
    vectors give no codes and no codebooks. Columns named like the added ones are replaced.
    """
    if not (1 <= entries <= 256 and rounds >= 1):
        raise ValueError("entries must be between 1 and 256, and rounds at least 1")
    spark, added = vectors.sparkSession, ("dimensions", "code", "error")
    others = F.struct(*(c for c in vectors.columns if c != "embedding" and c not in added)).alias("_row")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite).select(others, F.col("embedding").alias("_vector"))
    coded, books = [], []
    for length in sorted(n for n, in rows.select(F.size("_vector")).distinct().collect()):
        codes, found = _fit(rows.where(F.size("_vector") == length), parts, entries, rounds, scale)
        coded.append(codes.select("_row.*", F.lit(length).alias("dimensions"), F.col("_own").alias("code"), F.col("_error").alias("error")))
        books += [(length, part, entry, found[part, entry].tolist()) for part, entry in np.ndindex(found.shape[:2])]
    empty = rows.select("_row.*", F.lit(0).alias("dimensions"), F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).where("false")
    for codes in coded:
        empty = codes if len(coded) == 1 else empty.unionByName(codes)
    return empty, spark.createDataFrame(books, "dimensions int, part int, entry int, components array<long>")


def coded_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings in 16 parts of 64 entries, with errors by vector and by label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    codes = written(codes, "coded-vectors")
    labels = written(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "_label")
    entry = F.array_sort(F.collect_list(F.struct("part", "entry", "components")))
    text = F.concat_ws(",", F.flatten(F.transform(entry, lambda e: e["components"])).cast("array<string>"))
    digest = books.groupBy("dimensions").agg(F.sha2(text, 256).alias("codebooks_sha256"))
    whole = codes.join(small_enough(labels), F.col("label").eqNullSafe(F.col("_label"))).join(F.broadcast(digest), "dimensions")
    return whole.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
