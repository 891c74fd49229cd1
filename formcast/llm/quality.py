"""Document quality by a factorisation machine over hashed words, structure statistics and metadata.

Besides a weight of its own each feature has a short vector; two features that occur together add the product of their
vectors. The sum over all pairs takes linear time: half of (square of the sum less sum of the squares), per dimension.
The machine is fitted in numpy on a bounded sample of labelled documents and applied to all texts in their partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import LOWER, keyed_bucket, read_table, small_enough, text_slices, word_keys, written

WORD_BUCKETS = 1 << 16
BINS = 16
#: Labelled documents that a machine is fitted to at most.
SAMPLE_ROWS = 12_000
#: Columns of documents that are read besides the text.
METADATA = ("n_chars",)

_letters = np.zeros(256, bool)
_letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_KINDS = {
    "letters": _letters,
    "capitals": np.isin(np.arange(256), np.arange(65, 91)),
    "digits": np.isin(np.arange(256), np.arange(48, 58)),
    "stops": np.isin(np.arange(256), [*b".,;:!?"]),
    "lines": np.arange(256) == 10,
    "symbols": np.isin(np.arange(256), [*b"#$%&*+/<=>@[\\]^_`{|}~"]),
}
#: Statistics of a text, each cut into bins on a logarithmic scale: shares of kinds of bytes, then these.
_OTHERS = ("length", "word length", "distinct words", "most frequent word", "repeated neighbours")


def features(data: np.ndarray, at: np.ndarray, metadata: list[np.ndarray] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value), in order of the rows, for texts that start at ``at``.

    Words are hashed to buckets and weighted by the square root of their share of the text. Each statistic and metadata
    value sets one feature, that of its bin. Every row has features, empty texts too.
    """
    rows, size = len(at) - 1, np.diff(at)
    keys, row = (x[:-rows] for x in word_keys(LOWER[data], at))  # without the ends
    word = (keys % np.uint64(WORD_BUCKETS)).astype(np.int64)
    both, count = np.unique(row * WORD_BUCKETS + word, return_counts=True)
    which, bucket = both // WORD_BUCKETS, both % WORD_BUCKETS
    words = np.maximum(1, np.bincount(row, minlength=rows))
    same = np.zeros(rows)
    if len(row) > 1:
        same = np.bincount(row[1:][(row[1:] == row[:-1]) & (word[1:] == word[:-1])], minlength=rows)
    most = np.zeros(rows)
    np.maximum.at(most, which, count)
    sums = lambda mask: np.diff(np.r_[0, np.cumsum(mask[data])][at])
    stats = [sums(mask) / np.maximum(1, size) for mask in _KINDS.values()]
    stats += [size / 1e5, sums(np.arange(256) > 32) / words / 50, np.bincount(which, minlength=rows) / words, most / words, same / words, *metadata]
    binned = [WORD_BUCKETS + n * BINS + np.clip(BINS + np.floor(1.5 * np.log2(np.maximum(np.nan_to_num(x), 1e-9))), 0, BINS - 1).astype(np.int64) for n, x in enumerate(stats)]
    row = np.r_[which, np.tile(np.arange(rows), len(stats))]
    order = np.argsort(row, kind="stable")
    return row[order], np.r_[bucket, np.concatenate(binned)][order], np.r_[np.sqrt(count / words[which]), np.full(rows * len(stats), 0.5)][order]


@dataclass
class Machine:
    """A factorisation machine: bias, a weight and a vector for each feature, and the metadata columns that it reads."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def margin(self, feature: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of rows whose features start at ``first``, and the summed vectors."""
        scaled = self.vectors[feature] * value[:, None]
        total = np.add.reduceat(scaled, first)
        pairs = (total**2 - np.add.reduceat(scaled**2, first)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[feature] * value, first) + pairs, total


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, factors: int = 8, turns: int = 12, rate: float = 0.02, seed: int = 0) -> Machine:
    """Fit by Adam on the logistic loss. Each row is its features and their values."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(size, np.float32), rng.normal(0, 0.05, (size, factors)).astype(np.float32))
    moments = {name: [np.zeros_like(getattr(machine, name)), np.zeros_like(getattr(machine, name))] for name in ("weights", "vectors")}
    step = 0
    for _ in range(turns):
        order = rng.permutation(len(rows))
        for begin in range(0, len(rows), 128):
            chosen, step = order[begin : begin + 128], step + 1
            sizes = np.array([len(rows[i][0]) for i in chosen])
            feature, value = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
            margin, total = machine.margin(feature, value, np.r_[0, np.cumsum(sizes)[:-1]])
            error = np.repeat(1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen], sizes) / len(chosen)
            machine.bias -= rate * error.sum() / max(1, sizes.mean())
            used, place = np.unique(feature, return_inverse=True)
            slopes = {"weights": np.bincount(place, error * value)}
            each = (np.repeat(total, sizes, axis=0) - machine.vectors[feature] * value[:, None]) * (error * value)[:, None]
            slopes["vectors"] = np.stack([np.bincount(place, each[:, k]) for k in range(factors)], 1)
            for name, slope in slopes.items():
                target, (one, two) = getattr(machine, name), moments[name]
                slope = slope + 1e-5 * target[used]
                one[used] = 0.9 * one[used] + 0.1 * slope
                two[used] = 0.999 * two[used] + 0.001 * slope**2
                target[used] -= rate * (one[used] / (1 - 0.9**step)) / (np.sqrt(two[used] / (1 - 0.999**step)) + 1e-8)
    return machine


def _inputs(batches: Iterable[pa.RecordBatch], metadata: tuple[str, ...]):
    for batch, data, at in text_slices(batches):
        extra = [np.abs(batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False)) / 1e5 for c in metadata]
        row, feature, value = features(data, at, extra)
        yield batch, np.searchsorted(row, np.arange(batch.num_rows + 1)), feature, value


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), most: int = SAMPLE_ROWS) -> Machine:
    """Fit a machine to at most ``most`` of the labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and label (0 or 1); null labels are left out. Without any labels every document scores one half.
    """
    size = WORD_BUCKETS + BINS * (len(_KINDS) + len(_OTHERS) + len(metadata))
    chosen = labels.where("label IS NOT NULL").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")

    def describe(batches):
        for batch, first, feature, value in _inputs(batches, metadata):
            lists = [pa.ListArray.from_arrays(first.astype(np.int32), pa.array(x)) for x in (feature.astype(np.int32), value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label").cast(pa.float64()), *lists], names=["doc_id", "label", "feature", "value"])

    found = sample.mapInArrow(describe, "doc_id long, label double, feature array<int>, value array<float>").toArrow().sort_by("doc_id").combine_chunks()
    if not found.num_rows:
        return Machine(0.0, np.zeros(size, np.float32), np.zeros((size, 1), np.float32), metadata)
    rows = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(found["feature"], found["value"])]
    machine = fit(rows, found["label"].to_numpy(), size)
    machine.metadata = metadata
    return machine


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 in place of the text. Null and empty texts are scored by their statistics."""
    docs = docs.drop("score")
    kept = [f for f in docs.schema if f.name != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def apply(batches):
        for batch, first, feature, value in _inputs(batches, shared.value.metadata):
            margin, _ = shared.value.margin(feature, value, first[:-1])
            found = 1 / (1 + np.exp(-np.clip(margin, -30, 30).astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found)], names=[*(f.name for f in kept), "score"])

    return docs.mapInArrow(apply, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"]))


def _held_out() -> Column:
    return keyed_bucket(F.col("doc_id"), 5) == 0


def _fitted(docs: DataFrame, labels: DataFrame) -> Machine:
    return train(docs, labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label")), METADATA)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without those that score under ``least``; one labelled document in five takes no part in the fit."""
    scored = score(docs.select("doc_id", "text", *METADATA), _fitted(docs, labels))
    rejected = written(scored.where(F.col("score") < least).select("doc_id").distinct(), "low-quality")
    return docs.join(small_enough(rejected), "doc_id", "left_anti").select(*docs.columns)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from its text and metadata."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", *METADATA)
    scored = score(docs, _fitted(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
