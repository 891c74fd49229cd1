"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over each window, the greatest response of every filter is
kept, and a softmax layer turns them into languages. The network is trained in numpy on windows of a bounded sample of labelled
documents. For use it is folded into tables of responses to single bytes and byte pairs, so a filter needs one or two look-ups at each place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import keyed_bucket, read_table, text_slices

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training documents and windows of each language, about.
DOCS_PER_LANGUAGE, WINDOWS_PER_DOC = 1_000, 4
#: Number of values that a document's draw can take, far more than a language has documents.
DRAWS = 1 << 53


def windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows side by side, the last of each filled up with zeros; and each window's row."""
    size = np.diff(at)
    count = -(-size // WINDOW)
    row = np.repeat(np.arange(len(size)), count)
    begins = np.r_[0, np.cumsum(count)[:-1]] * WINDOW
    out = np.zeros(len(row) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(begins - at[:-1], size)] = data
    return out.reshape(-1, WINDOW), row


@dataclass
class Network:
    """Byte vectors, filters by width, their biases, and the softmax layer."""

    languages: list[str]
    bytes: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    offset: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """For each width the responses to what stands at its first bytes, in pairs, and to a last single byte."""
        found = []
        for width, weights in zip(WIDTHS, self.filters):
            single = [self.bytes @ weights[k] for k in range(width)]
            pairs = [(single[k][:, None] + single[k + 1][None]).reshape(65_536, -1) for k in range(0, width - 1, 2)]
            found.append([x.astype(np.float32) for x in pairs + single[width - 1 :] * (width % 2)])
        return found


def _logits(network: Network, tables: list[list[np.ndarray]], found: np.ndarray) -> np.ndarray:
    """Softmax inputs of each window."""
    out = []
    for first in range(0, len(found), 256):
        part = found[first : first + 256]
        pairs = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
        pooled = []
        for width, parts, bias in zip(WIDTHS, tables, network.biases):
            places = WINDOW - width + 1
            sums = parts[0][pairs[:, :places]]
            for k, table in enumerate(parts[1:], 1):
                sums += table[(pairs if len(table) > 256 else part)[:, 2 * k : 2 * k + places]]
            pooled.append(np.maximum(sums.max(1) + bias, 0))
        out.append(np.concatenate(pooled, 1) @ network.dense + network.offset)
    return np.concatenate(out) if out else np.zeros((0, len(network.languages)))


def fit(found: np.ndarray, label: np.ndarray, languages: list[str], turns: int = 4, rate: float = 0.004, seed: int = 0) -> Network:
    """Train on windows and the places of their languages in ``languages``, by Adam on the cross entropy."""
    rng, size = np.random.default_rng(seed), 8
    values = [rng.normal(0, 0.5, (256, size)), *(rng.normal(0, (1 / (w * size)) ** 0.5, (w, size, FILTERS)) for w in WIDTHS), *(np.zeros(FILTERS) for _ in WIDTHS)]
    values += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))]
    moments, step, n = [(np.zeros_like(v), np.zeros_like(v)) for v in values], 0, len(WIDTHS)
    for _ in range(turns):
        order = rng.permutation(len(found))
        for begin in range(0, len(found), 64):
            chosen, step = order[begin : begin + 64], step + 1
            x, rows = found[chosen], len(chosen)
            table, dense = values[0], values[-2]
            pooled, best = [], []
            for width, weights, bias in zip(WIDTHS, values[1 : n + 1], values[n + 1 : 2 * n + 1]):
                places = WINDOW - width + 1
                sums = sum((table @ weights[k])[x[:, k : k + places]] for k in range(width)) + bias
                best.append(sums.argmax(1))
                pooled.append(np.maximum(sums.max(1), 0))
            hidden = np.concatenate(pooled, 1)
            logits = hidden @ dense + values[-1]
            chance = np.exp(logits - logits.max(1, keepdims=True))
            slope = chance / chance.sum(1, keepdims=True)
            slope[np.arange(rows), label[chosen]] -= 1
            slope /= rows
            back = (slope @ dense.T) * (hidden > 0)
            slopes = [np.zeros_like(v) for v in values]
            slopes[-2], slopes[-1] = hidden.T @ slope, slope.sum(0)
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                slopes[n + 1 + i] = part.sum(0)
                for k in range(width):
                    at = np.take_along_axis(x, best[i] + k, 1)  # the byte under each filter's greatest response
                    slopes[1 + i][k] = np.einsum("rf,rfd->df", part, table[at])
                    np.add.at(slopes[0], at, part[:, :, None] * values[1 + i][k].T[None])
            for value, change, (one, two) in zip(values, slopes, moments):
                one += 0.1 * (change - one)
                two += 0.001 * (change**2 - two)
                value -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)
    return Network(languages, values[0], values[1 : n + 1], values[n + 1 : 2 * n + 1], values[-2], values[-1])


def drawn_below(n: int) -> int:
    """The bound under which about ``DOCS_PER_LANGUAGE`` of ``n`` draws lie, or all of fewer."""
    return DRAWS * min(n, DOCS_PER_LANGUAGE) // max(1, n)


def train(docs: DataFrame) -> Network | None:
    """Train on windows of about ``DOCS_PER_LANGUAGE`` documents of each language in ``docs`` (doc_id, text, lang).

    Rows with a null text or language take no part. Without any rows left there is no network.
    """
    docs = docs.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(DRAWS))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, drawn_below(n))))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in text_slices(batches):
            found, row = windows(data, at)
            key = np.random.default_rng(len(data)).random(len(row))
            order = np.lexsort((key, row))
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            chosen = order[rank < WINDOWS_PER_DOC]
            yield pa.RecordBatch.from_arrays([pa.array([bytes(w) for w in found[chosen]], pa.binary()), batch.column("lang").take(pa.array(row[chosen]))], names=["window", "lang"])

    table = docs.where(draw < share[F.col("lang")]).mapInArrow(cut, "window binary, lang string").toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])
    if not table.num_rows:
        return None
    languages = sorted(set(table["lang"].to_pylist()))
    found = np.frombuffer(b"".join(table["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return fit(found, np.searchsorted(languages, table["lang"].to_pylist()), languages)


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with lang_pred and score in place of the text: the softmax of the mean over all windows of a text.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything without a network.
    """
    docs = docs.drop("lang_pred", "score")
    kept = [f for f in docs.schema if f.name != "text"]
    shared = docs.sparkSession.sparkContext.broadcast((network, network and network.tables()))
    plain = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tables = shared.value
        for batch, data, at in text_slices(batches):
            lang, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            letters = np.diff(np.r_[0, np.cumsum(plain[data])][at]) > 0
            for row in np.flatnonzero(~letters & (np.diff(at) > 0)):
                letters[row] = any(map(str.isalpha, data[at[row] : at[row + 1]].tobytes().decode("utf-8", "replace")))
            if model and letters.any():
                found, row = windows(data, at)
                logits = _logits(model, tables, found)
                mean = np.stack([np.bincount(row, x, minlength=batch.num_rows) for x in logits.T], 1) / np.maximum(1, np.bincount(row, minlength=batch.num_rows))[:, None]
                chance = np.exp(mean - mean.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                lang[letters] = np.array(model.languages, object)[chance.argmax(1)][letters]
                score[letters] = chance.max(1)[letters]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(lang, pa.string()), pa.array(score)], names=[*(f.name for f in kept), "lang_pred", "score"])

    return docs.mapInArrow(apply, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "lang_pred string", "score double"]))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one in five (by the checksum of its id) is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = keyed_bucket(F.col("doc_id"), 5) == 0
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), train(docs.where(~held_out)))
