"""Tokens against the tokenizers library and against plain merging, on texts made up for the tests."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from formcast.llm.pair_encoding import PairEncoder, TextCoder, decode_tokens, encode_texts, tokenized_documents

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def made_up_texts():
    rng = random.Random(3)
    odd = [None, "", " ", "A<|endoftext|>b <|startoftext|> <|endoftext|", "İΣΑΣ ΟΔΟΣ é ́x", "\x1c a\x85b\xa0c\x00", "x" * 30_000, "don't 've 12345 !!?</w> </w>"]
    runs = ["a" * n for n in range(1, 40)] + ["".join(rng.choice("aeht'sn!. ") for _ in range(90)) for _ in range(200)]
    wild = ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x300, 0x3100), rng.randrange(0xE000, 0x1FFFF)])) for _ in range(50)) for _ in range(200)]
    return odd + runs + wild


@needs_files
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_tokens_and_texts_as_the_library(spark, name):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as source:
        file = source.read()
    texts, library = made_up_texts(), Tokenizer.from_str(file)
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(3)
    encoded = encode_texts(docs, file)
    assert encoded.columns == ["doc_id", "text", "tokens"]
    tokens = {r.doc_id: bytes(r.tokens) for r in encoded.collect()}
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert tokens == {n: struct.pack(f"<{len(ids)}I", *ids) for n, ids in enumerate(want)}
    decoded = {r.doc_id: r.text for r in decode_tokens(encoded, file).collect()}
    assert decoded == dict(enumerate(library.decode_batch(want, skip_special_tokens=False)))
    assert encode_texts(docs.limit(0), file).count() == 0


@needs_files
def test_byte_level_texts_come_back_whole():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as source:
        coder = TextCoder(source.read())
    for text in made_up_texts():
        assert coder.decode(coder.encode((text or "").encode())).decode() == (text or "")


def merged(word, merges):
    """Apply the first merge that is present, leftmost first, until none is."""
    parts = list(word)
    while True:
        ranked = [(merges.index(pair), n) for n, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        if not ranked:
            return parts
        n = min(ranked)[1]
        parts[n : n + 2] = ["".join(parts[n : n + 2])]


def test_covers_equal_merging_for_random_merges():
    rng = random.Random(5)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 12:
            pair = (rng.choice(tokens), rng.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        encoder = PairEncoder({t: n for n, t in enumerate(tokens)}, merges)
        for _ in range(60):
            word = "".join(rng.choice("aabc") for _ in range(rng.randrange(1, 25)))
            ids = encoder.words[word]
            assert [tokens[i] for i in struct.unpack(f"<{len(ids) // 4}I", ids)] == merged(word, merges), (word, merges)


@needs_files
def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(1, "Two words", "x"), (2, None, None)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in tokenized_documents(spark, str(tmp_path), FOLDER).collect()}
    assert found[1].n_tokens == 2 and found[2].n_tokens == 0 and found[2].ids_sha256 == found[2].decoded_sha256 != found[1].ids_sha256
