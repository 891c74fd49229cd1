"""Scoring texts with prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts. A symbol is predicted from the longest context that the trie knows; if it never
followed that context, the model escapes to the next shorter one, where the symbols that the longer context could have
predicted are excluded. Escape weights follow method D: each known symbol gives half a count to the escape.

Training counts the symbol strings of every order in all training texts with one distributed aggregation. The trie holds
every string counted, also those seen once, so it grows with the corpus: about 40 to 60 bytes a string in each scoring process.
Because the trained trie never changes, all exclusions are folded into a few numbers per context when it is compiled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import FIRST_WORD_KEY, LOWER, MIX, keyed_bucket, read_table, text_slices, word_keys, written

ORDER = 5
MAX_WORDS = 500_000
SCORE_BYTES = 1 << 20
_EMPTY = np.uint64(255 << 56)  # stands for the empty context in the table, where zero marks a free slot


def symbol_strings(data: np.ndarray, at: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol with its ``order`` preceding bytes as an integer (symbol lowest), text by text, and the row starts.

    Each text ends with one zero symbol, and zeros stand before its first byte.
    """
    rows = len(at) - 1
    stream = np.zeros(len(data) + (rows + 1) * order, np.uint64)
    row = np.repeat(np.arange(rows), np.diff(at))
    stream[np.arange(len(data)) + (row + 1) * order] = data
    strings = stream.copy()
    for back in range(1, order + 1):
        strings[back:] |= stream[:-back] << np.uint64(8 * back)
    starts = at + np.arange(rows + 1)
    sizes = np.diff(starts)
    places = np.arange(starts[-1]) + np.repeat(np.arange(1, rows + 1) * order - np.arange(rows), sizes)
    return strings[places], starts


def _tag(strings: np.ndarray, length: int) -> np.ndarray:
    """Keep the last ``length`` bytes and note the length in the top byte."""
    if not length:
        return np.full(len(strings), _EMPTY)
    return (strings & np.uint64((1 << 8 * length) - 1)) | np.uint64(length << 56)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by = np.argsort(keys)
    keys, counts = keys[by], counts[by]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _count_batches(keys: np.ndarray, counts: np.ndarray, rows: int = 500_000) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(keys), rows):
        part = slice(first, first + rows)
        yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(counts[part])], names=["key", "n"])


def _count_strings(order: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, pending = [], [], 0
        for _, data, at in text_slices(batches):
            data = LOWER[data]
            for found, n in (np.unique(x, return_counts=True) for x in (_tag(symbol_strings(data, at, order)[0], order + 1), word_keys(data, at)[0])):
                keys.append(found)
                counts.append(n)
                pending += len(found)
            if pending > 4_000_000:
                merged = _summed(np.concatenate(keys), np.concatenate(counts))
                keys, counts, pending = [merged[0]], [merged[1]], 0
        if not keys:
            return
        found, n = _summed(np.concatenate(keys), np.concatenate(counts))
        words = np.searchsorted(found, FIRST_WORD_KEY)
        yield from _count_batches(found[words:], n[words:])
        found, n = found[:words], n[:words]
        for length in range(order + 1, 0, -1):
            found, n = _summed(_tag(found, length), n)
            yield from _count_batches(found, n)

    return count


class Index:
    """An open-addressing table from 64-bit keys (never zero) to their positions."""

    def __init__(self, keys: np.ndarray):
        self.size, bits = len(keys), max(4, int(1.5 * len(keys)).bit_length())
        self.slots, self.rows = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)
        self.shift = np.uint64(64 - bits)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = np.flatnonzero(self.slots[slot] == 0)
            first = np.zeros(len(left), bool)
            first[free[np.unique(slot[free], return_index=True)[1]]] = True
            self.slots[slot[first]], self.rows[slot[first]] = keys[left[first]], left[first]
            left, slot = left[~first], (slot[~first] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MIX) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key; ``size`` for keys that are not there."""
        slot = self._slot(keys)
        kept = self.slots[slot]
        hit = kept == keys
        out = np.where(hit, self.rows[slot], self.size)
        left = np.flatnonzero(~hit & (kept != 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & (len(self.slots) - 1)
            kept = self.slots[slot]
            hit = kept == keys[left]
            out[left[hit]] = self.rows[slot[hit]]
            on = ~hit & (kept != 0)
            left, slot = left[on], slot[on]
        return out


@dataclass
class Trie:
    """A compiled context trie: weights of tagged strings, with a last row of NaN for those it lacks."""

    order: int
    index: Index
    values: np.ndarray
    uniform: float

    def log_probability(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 probability of each text, its end included."""
        strings, starts = symbol_strings(data, at, self.order)
        score = np.zeros(len(strings))
        left, total = np.arange(len(strings)), np.zeros(len(strings))
        below = np.full(len(strings), np.nan)  # set once a longer context was left by an escape
        for length in range(self.order + 1, 0, -1):
            node = self.values[self.index.find(_tag(strings, length))]
            escaped = ~np.isnan(below)
            gain = np.where(escaped, node[:, 0] + below, node[:, 1])
            known = ~np.isnan(gain)
            score[left[known]] = total[known] + gain[known]
            rest = ~known
            left, strings, total, below, escaped = left[rest], strings[rest], total[rest], below[rest], escaped[rest]
            context = self.values[self.index.find(_tag(strings >> np.uint64(8), length - 1))]
            has = ~np.isnan(context[:, 2])
            total += np.where(has, np.where(escaped, context[:, 2] + below, context[:, 3]), 0)
            below = np.where(has, context[:, 4], below)
        score[left] = total + self.uniform
        return np.add.reduceat(score, starts[:-1]) if len(starts) > 1 else np.zeros(0)


def compile_trie(keys: np.ndarray, counts: np.ndarray, order: int) -> Trie:
    """Fold counts of tagged strings into log10 weights.

    Columns of ``values``: symbol weight, its probability in its own context; as a context: escape weight, escape
    probability, and the divisor of the next shorter context when this one's symbols are excluded there.
    """
    padding = np.array([length << 56 for length in range(1, order + 1)], np.uint64)  # what stands before a text is a context, never a symbol
    keys, n = _summed(np.r_[np.asarray(keys, np.uint64), padding], np.r_[np.asarray(counts, np.float64), np.zeros(order)])
    length = (keys >> np.uint64(56)).astype(np.int64)
    strings = keys & np.uint64((1 << 56) - 1)
    root = np.uint64(0)  # the empty context has length 0 and no bytes
    keys = np.r_[root, keys]
    length, strings, n = np.r_[0, length], np.r_[root, strings], np.r_[n[length == 1].sum(), n]
    find = lambda wanted: np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    child, seen = length > 0, (length > 0) & (n > 0)
    parent = np.zeros(len(keys), np.int64)
    parent[child] = find(np.where(length[child] > 1, (strings[child] >> np.uint64(8)) | ((length[child] - 1).astype(np.uint64) << np.uint64(56)), root))
    shorter = np.zeros(len(keys), np.int64)  # the same symbol after one byte less
    deep = length > 1
    shorter[deep] = find((strings[deep] & ((np.uint64(1) << (8 * (length[deep] - 1)).astype(np.uint64)) - np.uint64(1))) | ((length[deep] - 1).astype(np.uint64) << np.uint64(56)))
    size = len(keys)
    kinds = np.bincount(parent[seen], minlength=size)
    kept = np.bincount(parent[child], n[child], minlength=size)
    whole = np.maximum(n, kept)
    escape = whole - kept + kinds / 2
    excluded = np.bincount(parent[deep & seen], n[shorter[deep & seen]] - 0.5, minlength=size)
    divisor = np.maximum(whole[shorter], 1e-9) - excluded
    with np.errstate(divide="ignore", invalid="ignore"):
        values = np.stack([np.log10(n - 0.5), np.log10((n - 0.5) / whole[parent]), np.log10(escape), np.log10(escape / whole), -np.log10(divisor)], 1)
    values[kinds == 0, 2:] = np.nan
    values[0, [0, 1]] = np.nan
    values[0, 4] = 0
    # Below the empty context every symbol that training lacks is equally likely.
    uniform = -np.log10(max(1, 256 - kinds[0]))
    keys[0] = _EMPTY
    values = np.vstack([values, np.full(5, np.nan)]).astype(np.float32)
    return Trie(order, Index(keys), values, float(uniform))


@dataclass
class Model:
    """What scoring needs: the context trie, the most frequent words with their counts, and where all counts lie."""

    trie: Trie
    words: Index
    word_counts: np.ndarray
    tokens: int
    distinct: int
    counts: DataFrame | None = None

    def __getstate__(self):
        return self.__dict__ | {"counts": None}


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent keys, at most ``most``: the count that they need comes from a histogram with fixed bins."""
    step = F.floor(F.log2("n") * 8)
    kept, least = 0, None
    for level, n in sorted(counts.groupBy(step.alias("level")).count().collect(), reverse=True):
        kept += n
        if kept > most:
            break
        least = level
    return counts.where(step >= least) if least is not None else counts.limit(0)


def _collected(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("key", "n").toArrow()
    return table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()


def train(texts: DataFrame, order: int = ORDER, max_words: int = MAX_WORDS) -> Model:
    """Count contexts and words of all texts in the column ``text`` and compile the model.

    The trie holds every string. At most ``max_words`` word counts travel with the model; the rest stay
    in the counts table, which scoring joins. No texts at all give a model in which every byte is equally likely.
    """
    counts = texts.select("text").mapInArrow(_count_strings(order), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = written(counts, "text-counts")
    words = counts.where("key < 0")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    trie = compile_trie(*_collected(counts.where("key > 0")), order)
    keys, n = _collected(_most_frequent(words, max_words))
    return Model(trie, Index(keys), np.r_[n, 0], tokens, distinct, words)


SCORES = "n_tokens long, n_known long, known_log double, rare array<long>, score double"


def _score_batches(shared):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, data, at in text_slices(batches, limit=SCORE_BYTES):
            data, rows = LOWER[data], batch.num_rows
            keys, row = word_keys(data, at)
            place = model.words.find(keys)
            n = model.word_counts[place]
            rare = np.flatnonzero(place == model.words.size)
            rare = rare[np.argsort(row[rare], kind="stable")]
            lists = pa.ListArray.from_arrays(np.searchsorted(row[rare], np.arange(rows + 1)).astype(np.int32), keys[rare].view(np.int64))
            found = [np.bincount(row, minlength=rows), np.bincount(row[n > 0], minlength=rows), np.bincount(row, np.log10(n + 1), minlength=rows), lists, model.trie.log_probability(data, at)]
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, found)], names=[*kept, "n_tokens", "n_known", "known_log", "rare", "score"])

    return score


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Columns of ``docs`` but its text, with n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the whole text and its end under the trie. ``base_score`` is that of its words
    under add-one smoothed word counts. A null or empty text is one end token. Columns of ``docs`` with the names of new ones are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score", "known_log", "rare")
    spark, kept = docs.sparkSession, [c for c in docs.columns if c != "text"]
    shared = spark.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    scored = written(rows.mapInArrow(_score_batches(shared), f"{schema}, _row long, {SCORES}"), "text-scores")
    rare = scored.select("_row", F.explode("rare").alias("key")).join(model.counts, "key")
    rare = rare.groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_log"))
    return scored.join(rare, "_row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + F.coalesce("_log", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"), "score")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one in seven (by the checksum of its id) is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", (keyed_bucket(F.col("doc_id"), 7) == 2).alias("held_out"), "text")
    return score(docs, train(docs.where("NOT held_out")))
