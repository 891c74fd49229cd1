"""Passages that repeat across documents, found by content-defined chunking with a gear rolling hash.

A chunk opens wherever the gear hash of the next 16 bytes is the smallest of some ``WINDOW`` places in a row, and closes at the
smallest hash of the ``CLOSING`` places that follow its first ``MIN_BYTES``. Both cuts depend on the text around them only, so chunks vary in size
and move with the text when something is put in before it. Chunks are compared by digest; those found in two or
more documents make up the repeated spans of each document. A shared passage of 238 bytes always holds a whole chunk: the smallest
hash of its first places opens one in every document, and the passage reaches beyond all places where that can close.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import read_table, text_slices, written

MIN_BYTES = 128
#: Places of which the smallest hash opens a chunk, a power of two; on average one byte in 32 does.
WINDOW = 64
#: Places at which a chunk may close.
CLOSING = 32
_REACH = 16
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """For each byte the gear hash of it and the 15 before: the sum of their table values, shifted by their distance."""
    out, reach = _GEAR[data], 1
    while reach < _REACH:
        longer = out.copy()
        longer[reach:] += out[:-reach] << np.uint32(reach)
        out, reach = longer, 2 * reach
    return out


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``WINDOW`` values in a row."""
    reach = 1
    while reach < WINDOW:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return values


def chunk_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of every chunk of the texts that start at ``at``. Each text also opens and ends with a chunk.

    A chunk whose places to close reach beyond the text runs to the text's end.
    """
    if len(data) < MIN_BYTES:
        return (np.zeros(0, np.int64),) * 3
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    ahead = gear_hash(data)[_REACH - 1 :]
    least = _sliding(ahead, np.minimum)
    least[row[: len(least)] != row[-len(least) :]] = 0  # windows that reach into the next text open nothing
    opens = np.flatnonzero(ahead == _sliding(np.pad(least, WINDOW - 1), np.maximum))
    opens = opens[opens + MIN_BYTES <= at[row[opens] + 1]]
    long = np.diff(at) >= MIN_BYTES
    first = np.unique(np.r_[at[:-1][long], opens, at[1:][long] - MIN_BYTES])
    last = at[row[first] + 1]
    inside = first + MIN_BYTES + CLOSING + _REACH - 1 <= last
    places = np.lib.stride_tricks.sliding_window_view(ahead, CLOSING)[first[inside] + MIN_BYTES] if inside.any() else np.zeros((0, CLOSING))
    last[inside] = first[inside] + MIN_BYTES + places.argmin(1)
    return row[first], first, last


def chunks(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, start, size) of every chunk, in bytes of the UTF-8 text. Equal chunks that touch, as in a long line of dashes, are one row."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch, data, at in text_slices(batches):
            row, first, last = chunk_bounds(data, at)
            raw = data.tobytes()
            found = np.fromiter((digest(raw[a:b]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
            goes_on = (found[1:] == found[:-1]) & (row[1:] == row[:-1]) & (first[1:] <= last[:-1])
            opens, ends = np.r_[True, ~goes_on][: len(found)], np.r_[~goes_on, True][: len(found)]
            found, row, first, last = found[opens], row[opens], first[opens], last[ends]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array((first - at[row]).astype(np.int32)), pa.array((last - first).astype(np.int32))],
                names=["digest", "doc_id", "start", "size"])

    return docs.select("doc_id", "text").mapInArrow(cut, "digest long, doc_id long, start int, size int")


def settled_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray, first_doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row of the document, start, end and first_doc of the spans that chunks sorted by document cover.

    Where chunks overlap, the smallest first_doc holds. A span ends where that changes. Each chunk covers a run of
    the pieces between all edges; it is noted for two blocks of a power of two that make up the run, and blocks are halved to pieces.
    """
    opens = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    base = np.repeat(np.arange(len(opens)), np.diff(np.r_[opens, len(doc)])) << 32
    edges = np.unique(np.r_[base + start, base + end])
    a, b = np.searchsorted(edges, base + start), np.searchsorted(edges, base + end)
    level = np.frexp(b - a)[1] - 1
    none = np.iinfo(np.int64).max
    least = np.full(len(edges), none)
    for k in range(level.max(), -1, -1):
        here = level == k
        np.minimum.at(least, a[here], first_doc[here])
        np.minimum.at(least, b[here] - (1 << k), first_doc[here])
        if k:
            half = 1 << (k - 1)
            least = np.minimum(least, np.r_[np.full(half, none), least[:-half]])
    turns = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    low, high, least = edges[turns[:-1]], edges[turns[1:]], least[turns[:-1]]
    low, high, least = (x[least != none] for x in (low, high, least))
    return opens[low >> 32], low & 0xFFFFFFFF, high - (low >> 32 << 32), least


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of whole documents; the last document of a batch may go on in the next one."""

    def settled(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        row, *found = settled_spans(_ids(table), *(table[c].to_numpy() for c in ("start", "end", "first_doc")))
        ids = table["doc_id"].take(pa.array(row)).combine_chunks()
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, found)], names=["doc_id", "start", "end", "first_doc"])

    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = _ids(batch)
        last = int(np.searchsorted(ids, ids[-1]))
        if last:
            yield settled([*pending, batch.slice(0, last)])
            pending = []
        pending.append(batch.slice(last))
    if pending:
        yield settled(pending)


def _ids(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.fill_null(rows["doc_id"], np.iinfo(np.int64).min).to_numpy()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, first_doc, kept) for every span of a document that other documents hold too.

    Places are bytes of the UTF-8 text. ``first_doc`` is the smallest doc_id that shares the span, and a new span starts
    where it changes; ``kept`` marks the spans that stay when each passage is kept once, in that document. Texts under
    ``MIN_BYTES`` have no spans, nor do passages that repeat in one document only. Rows that repeat an id count as one document.
    """
    found = written(chunks(docs), "chunks")
    shared = found.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("_last")).where("first_doc < _last").drop("_last")
    spans = found.join(shared, "digest").select("doc_id", F.col("start").cast("long"), (F.col("start").cast("long") + F.col("size")).alias("end"), "first_doc")
    spans = spans.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(_settle, "doc_id long, start long, end long, first_doc long")
    return spans.select("doc_id", F.col("start").cast("int"), F.col("end").cast("int"), "first_doc", (F.col("doc_id") == F.col("first_doc")).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The repeated spans of all documents."""
    return repeated_spans(read_table(spark, root, "documents"))
