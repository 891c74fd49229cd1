"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

Tokens are what merging makes of a word exactly when every two neighbours are compatible: when merging their joined texts gives the
two back. So a word is covered from the left with the longest token that fits behind the one before, found by an Aho-Corasick matcher.
Where nothing fits, the last token gives way to the next shorter one. A word has one such cover up to each place, so a place
that failed never has to be tried again, and the time grows with the length of the word.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from formcast.llm.common import read_table, text_slices

#: Most words, of at most so many characters, whose tokens a task remembers.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 64

#: Tokens decoded at once; working arrays are a few dozen times as large.
DECODED_TOKENS = 100_000

#: Stands for the mark that a vocabulary puts at the end of words.
_END = "\0"


class _Memory(dict):
    """Results by key; starts anew when full, and works long keys out each time."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PairEncoder:
    """Tokens of words under a vocabulary ``{text: id}`` and its merges ``[(left, right)]``, first merge first."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end_of_word: str = ""):
        plain = lambda text: text.removesuffix(end_of_word) + _END if end_of_word and text.endswith(end_of_word) else text
        self.end = _END if end_of_word else ""
        self.size = {token: len(plain(text)) for text, token in vocabulary.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        broken = set()
        for rank, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if whole in self.halves or any(half not in self.halves and len(plain(text).rstrip(_END)) > 1 for half, text in zip(pair, (left, right))):
                raise ValueError("a token must have one merge, after those of its halves")
            self.rank[pair], self.halves[whole] = rank, pair
            if broken.intersection(pair) or self._first_merge_across(*pair) != rank:
                broken.add(whole)  # merging its text never ends in this token
        usable = {plain(text): token for text, token in vocabulary.items() if token not in broken and (token in self.halves or len(plain(text).rstrip(_END)) == 1)}
        self.matcher = ahocorasick.Automaton()
        for text, token in usable.items():
            self.matcher.add_word(text, (token, len(text) - 1))
        self.matcher.make_automaton()
        prefixes = lambda text: (usable.get(text[:n]) for n in range(len(text) - 1, 0, -1))
        self.shorter = {token: next((t for t in prefixes(text) if t is not None), None) for text, token in usable.items()}
        self.compatible: dict[int, bool] = {}
        self.words = _Memory(self._cover)

    def _first_merge_across(self, left: int, right: int) -> int | None:
        """Rank of the first merge over the border when the texts of two tokens are merged together; None if they stay apart."""
        first, gone = None, len(self.rank)  # the rank at which a part at the border is merged into its own token
        while True:
            part, taken = right, len(self.rank)
            while True:
                rank = self.rank.get((left, part))
                # Of equal merges the leftmost comes first: before one in the right token, after one in the left.
                if rank is not None and rank < gone and rank <= taken and (first is None or rank < first):
                    first = rank
                if part not in self.halves:
                    break
                taken = self.rank[self.halves[part]]
                part = self.halves[part][0]
            if left not in self.halves:
                return first
            gone = self.rank[self.halves[left]]
            left = self.halves[left][1]

    def _fits(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= 4 * REMEMBERED:
                self.compatible.clear()
            known = self.compatible[pair] = self._first_merge_across(left, right) is None
        return known

    def _cover(self, word: str) -> bytes:
        word += self.end
        longest = [None] * len(word)
        for last, (token, before) in self.matcher.iter(word):  # a longer match from the same place ends later
            longest[last - before] = token
        size, end, failed, path, place = self.size, len(word), set(), [], 0
        token = longest[0] if word else None
        while place < end:
            while token is not None and (place + size[token] in failed or path and not self._fits(path[-1], token)):
                token = self.shorter[token]
            if token is not None:
                path.append(token)
                place += size[token]
                token = longest[place] if place < end else None
            elif path:
                failed.add(place)
                token = path.pop()
                place -= size[token]
                token = self.shorter[token]
            else:
                raise ValueError("the vocabulary has no token for a character")
        return struct.pack(f"<{len(path)}I", *path)


class TextCoder:
    """Tokens of whole texts, and texts of tokens, for a byte-level tokenizer file. Tokens are packed as little-endian 32-bit integers."""

    def __init__(self, file: str):
        settings, whole = json.loads(file), Tokenizer.from_str(file)
        model, added = settings["model"], settings["added_tokens"]
        if model["type"] != "BPE" or any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("only byte-pair models with plain added tokens are supported")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.encoder = PairEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        self.marks = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        self.normal = whole.normalizer.normalize_str if whole.normalizer else str
        self.split = whole.pre_tokenizer.pre_tokenize_str
        # Where white space only separates words, a text can be taken apart there first, and most parts are known already.
        self.parted = [w for w, _ in self.split(self.normal(" a\t\n b"))] == ["a", "b"] and not any(re.search(r"\s", t) for t in self.added)
        self.parts = _Memory(self._part)
        self._lay_out({**model["vocab"], **{t["content"]: t["id"] for t in added}}, settings["decoder"])

    def _part(self, part: bytes) -> bytes:
        text, tokens, at = part.decode("utf-8", "replace"), [], 0
        words = lambda plain: [self.encoder.words[word] for word, _ in self.split(self.normal(plain))]
        if not self.marks.search(text):
            return b"".join(words(text))
        for mark in self.marks.finditer(text):
            tokens += [*words(text[at : mark.start()]), self.added[mark[0]]]
            at = mark.end()
        return b"".join(tokens + words(text[at:]))

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.parts.__getitem__, text.split())) if self.parted else self._part(text)

    def _lay_out(self, vocabulary: dict[str, int], decoder: dict | None) -> None:
        """All token texts in one array, and where each starts."""
        if decoder is None:  # token texts with spaces between them
            self.between, as_bytes = 1, lambda text: text.encode() + b" "
        elif decoder["type"] == "ByteLevel":
            shown = [n for n in range(256) if 33 <= n <= 126 or 161 <= n <= 172 or n >= 174]  # these bytes are written as themselves
            byte = {chr(n): n for n in shown} | {chr(256 + i): n for i, n in enumerate(sorted({*range(256)} - {*shown}))}
            self.between, as_bytes = 0, lambda text: bytes(byte[c] for c in text) if all(c in byte for c in text) else text.encode()
        else:
            raise ValueError(f"unknown decoder {decoder['type']}")
        texts = [b""] * (max(vocabulary.values()) + 1)
        for text, token in vocabulary.items():
            texts[token] = as_bytes(text)
        self.starts = np.cumsum([0, *map(len, texts)])
        self.texts = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, tokens: bytes) -> bytes:
        ids, parts = np.frombuffer(tokens, "<u4"), []
        ids = ids[ids < len(self.starts) - 1]
        for first in range(0, len(ids), DECODED_TOKENS):
            some = ids[first : first + DECODED_TOKENS]
            sizes = self.starts[some + 1] - self.starts[some]
            ends = np.cumsum(sizes)
            parts.append(self.texts[np.repeat(self.starts[some] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        text = b"".join(parts)
        return text[: len(text) - self.between].decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def _coder(file: str) -> TextCoder:
    return TextCoder(file)


def _mapped(rows: DataFrame, source: str, target: str, kind: T.DataType, file: str, work: Callable[[TextCoder, bytes], bytes]) -> DataFrame:
    others = [c for c in rows.columns if c != target or c == source]
    given = rows.select(*(F.col(c) for c in others))
    arrow = pa.string() if isinstance(kind, T.StringType) else pa.binary()

    def work_on(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(file)
        for batch, data, at in text_slices(batches, source):
            found = pa.array([work(coder, data[a:b].tobytes()) for a, b in zip(at, at[1:])], pa.binary()).cast(arrow)
            kept = [n for n in batch.schema.names if n != target]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), found], names=[*kept, target])

    fields = [f for f in given.schema.fields if f.name != target] + [T.StructField(target, kind)]
    return given.mapInArrow(work_on, T.StructType(fields))


def encode_texts(docs: DataFrame, file: str) -> DataFrame:
    """Add ``tokens``: the ids of each whole ``text`` under the tokenizer ``file`` (its JSON), as packed little-endian 32-bit integers.

    A null or empty text has no tokens. Repeated rows are kept. A column named tokens is replaced.
    """
    return _mapped(docs, "text", "tokens", T.BinaryType(), file, TextCoder.encode)


def decode_tokens(rows: DataFrame, file: str) -> DataFrame:
    """Add ``text``: what the packed ``tokens`` stand for. Null or no tokens give an empty text; a column named text is replaced."""
    return _mapped(rows, "tokens", "text", T.StringType(), file, TextCoder.decode)


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Length and digests of every document's tokens, and of the text that they decode to. ``tokenizers`` is the folder of tokenizer files."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        file = source.read()
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), file).select("doc_id", "tokens")
    size = (F.octet_length("tokens") / 4).cast("long").alias("n_tokens")
    return decode_tokens(encoded, file).select("doc_id", size, F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
