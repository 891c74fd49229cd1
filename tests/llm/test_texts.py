"""Text operators against plain versions of their rules, on rows made up for the tests."""

import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from formcast.llm import decontamination, language_id, language_model, licenses, quality, simhash, substrings
from formcast.llm.common import keyed_bucket

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, hash string, words string"


def prose(seed, words, vocabulary=3_000):
    """Made-up words; the same seed gives the same text."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + (int(x) * k) % 26) for k in (3, 7, 11, 5)) + str(x % 97) for x in rng.integers(1, vocabulary, words))


def frame(spark, texts, langs=None):
    return spark.createDataFrame([(n, t, (langs or {}).get(n), "s", None, "clash", None, "clash") for n, t in texts], SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (904, "\x00 é"), (905, "word " * 30_000)]


def test_contaminated_documents_survive_changed_words(spark):
    item = prose(1, 30).split()
    changed = [w if n % 9 else "other" for n, w in enumerate(item)]
    half = [w if n % 2 else "other" for n, w in enumerate(item)]
    docs = frame(spark, [(1, prose(2, 50) + " " + " ".join(item).upper()), (2, " ".join(changed) + prose(3, 10)), (3, " ".join(half)), (4, prose(4, 200)), *ODD])
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, prose(5, 8)), (11, " ".join(item[4:9])), (12, "one")], "item_id long, text string")
    found = decontamination.find_overlaps(docs, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7), (1, 11), (2, 11), (903, 12)}
    assert {(r.doc_id, r.item_id): r.place for r in found.collect()}[1, 7] == 50
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert decontamination.find_overlaps(docs.limit(0), bench).count() == 0
    assert decontamination.find_overlaps(docs, bench.limit(0)).count() == 0


def test_blocks_of_seeds_find_what_one_block_finds(spark, monkeypatch):
    items = [prose(300 + n, 16).split() for n in range(100)]
    docs = frame(spark, [(n, prose(500 + n, 20) + " " + " ".join("other" if k in (6, 8, 10) else w for k, w in enumerate(i)) + " end") for n, i in enumerate(items)])
    bench = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    whole = {tuple(r) for r in decontamination.find_overlaps(docs, bench).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_ROWS", 300)
    assert len(whole) > 50 and {tuple(r) for r in decontamination.find_overlaps(docs, bench).collect()} == whole


def test_an_overlap_is_the_best_of_all_places(spark):
    rng = np.random.default_rng(8)
    items = {n: rng.choice([*"abcdefgh"], rng.integers(8, 60)).tolist() for n in range(12)}
    docs = {}
    for n in range(60):
        own = [w if rng.random() > 0.08 else "x" for w in items[n % 12]]
        docs[n] = [*rng.choice([*"abcdefgh"], rng.integers(0, 30)), *own, *rng.choice([*"abcdefgh"], 9)]
    found = decontamination.find_overlaps(frame(spark, [(n, " ".join(w)) for n, w in docs.items()]), spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))

    def best(doc, item):
        highest = 0
        for start in range(1 - len(item), len(doc)):
            same = [start + k >= 0 and start + k < len(doc) and doc[start + k] == w for k, w in enumerate(item)]
            seeded = any(all(k + o < len(same) and same[k + o] for o in seed) and 0 <= start + k <= len(doc) - 8 and k <= len(item) - 8 for k in range(len(item)) for seed in decontamination.SEEDS)
            run = 0
            for k, equal in enumerate(same if seeded else []):
                if 0 <= start + k < len(doc):
                    run = max(0, run + (1 if equal else -1))
                    highest = max(highest, run)
        return highest

    plain = {(d, i): best(doc, item) for d, doc in docs.items() for i, item in items.items()}
    assert {(r.doc_id, r.item_id): r.overlap for r in found.collect()} == {key: n for key, n in plain.items() if n >= min(10, len(items[key[1]]))}


def test_context_model_is_a_distribution_and_base_counts_are_exact(spark):
    docs = frame(spark, [(n, prose(n, 40, 50)) for n in range(40)] + ODD)
    model = language_model.train(docs.where("doc_id < 30"), max_words=20)
    trie = model.trie
    for before in (b"", b"ab", b"zz\xff"):
        texts = [before] + [before + bytes([x]) for x in range(1, 256)]
        at = np.r_[0, np.cumsum([*map(len, texts)])]
        whole = trie.log_probability(np.frombuffer(b"".join(texts), np.uint8), at)
        assert len(whole) == 256 and (whole < 0).all()
    # all texts of one byte at most and what goes on after one byte together have probability one
    singles = [b""] + [bytes([x]) for x in range(1, 256)]
    ended = 10 ** trie.log_probability(np.frombuffer(b"".join(singles), np.uint8), np.r_[0, np.cumsum([*map(len, singles)])])
    assert 0 < ended.sum() <= 1 + 1e-5
    words = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    counts = Counter(w for r in docs.where("doc_id < 30").collect() for w in words(r.text))
    tokens, distinct = sum(counts.values()), len(counts)
    texts = {r.doc_id: r.text for r in docs.collect()}
    scored = language_model.score(docs.select("doc_id", "text", "score"), model).collect()
    assert len(scored) == docs.count()
    for r in scored:
        own = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), tokens)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (tokens + distinct + 1)) for w in own))
    held = [r for r in scored if 30 <= r.doc_id < 40]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) - 500
    empty = language_model.train(docs.limit(0))
    assert language_model.score(docs.select("doc_id", "text"), empty).count() == docs.count()


def test_contexts_seen_once_count_however_many_there_are(spark):
    letters = np.random.default_rng(6).integers(33, 123, (20, 25_000), dtype=np.uint8)  # over a million distinct strings
    docs = frame(spark, [(n, bytes(row).decode().lower()) for n, row in enumerate(letters)])
    scored = language_model.score(docs.select("doc_id", "text"), language_model.train(docs)).collect()
    assert len(scored) == 20 and all(r.score > -0.5 * 25_000 for r in scored)


def test_simhash_groups_match_all_pairs(spark):
    base = prose(3, 120).split()
    near = [(n, " ".join(base[:n] + ["new"] + base[n + 1 :])) for n in range(60)]
    docs = frame(spark, near + [(100 + n, prose(100 + n, 80)) for n in range(30)] + ODD)
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect()}

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {r.doc_id: plain(r.text) for r in docs.collect()}
    group = {d: d for d in marks}
    for _ in marks:
        group = {d: min(group[o] for o in marks if (marks[d] ^ marks[o]).bit_count() <= 4) for d in marks}
    assert found == {(d, int(np.uint64(m).view(np.int64)), group[d]) for d, m in marks.items()}
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(group.values()) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_thresholds_are_the_cheapest(spark):
    costs = np.random.default_rng(0).random((20, 3, 4)).cumsum(2)
    for row, chosen in zip(costs, simhash.allocate(costs, 2)):
        every = [(row[0, a + 1] + row[1, b + 1] + row[2, c + 1], (a, b, c)) for a in range(-1, 3) for b in range(-1, 3) for c in range(-1, 3) if a + b + c == 2]
        assert tuple(chosen) == min(every)[1]


def test_repeated_passages_are_found_wherever_they_stand(spark):
    shared = [prose(50 + n, 51) for n in range(40)]
    docs = [(2 * n, prose(1_000 + n, 30 + n) + " " + s) for n, s in enumerate(shared)] + [(2 * n + 1, s + " " + prose(2_000 + n, 50)) for n, s in enumerate(shared)]
    alone = prose(9, 60)
    clean = [(500, alone + " " + alone), (501, prose(10, 300)), (502, "a line of few words that many share\n" + prose(11, 90)), (503, "a line of few words that many share\n" + prose(12, 90))]
    table = frame(spark, docs + clean + ODD)
    found = substrings.repeated_spans(table).collect()
    hit = {r.doc_id for r in found}
    assert hit <= {d for d, _ in docs} and len(hit) >= 78
    texts = dict(docs)
    for r in found:
        span = texts[r.doc_id].encode()[r.start : r.end]
        assert any(span[:128] in t.encode() for d, t in docs if d != r.doc_id) and r.kept == (r.doc_id == r.first_doc)
    assert substrings.repeated_spans(table.limit(0)).count() == 0


def test_copies_that_share_a_passage_with_another_document_keep_the_rest_once(spark):
    before, common, after = (prose(n, 80) for n in (21, 22, 23))
    copy = f"{before} {common} {after}"
    texts = {1: f"{prose(24, 60)} {common} {prose(25, 60)}", 2: copy, 3: copy}
    left = {d: bytearray(t.encode()) for d, t in texts.items()}
    for r in substrings.repeated_spans(frame(spark, [*texts.items()])).collect():
        if not r.kept:
            left[r.doc_id][r.start : r.end] = b"#" * (r.end - r.start)
    for passage in (before, common, after):
        assert [d for d in texts if passage[150:-150].encode() in left[d]] == [1 if passage == common else 2]


def test_every_passage_of_238_bytes_holds_a_common_chunk():
    passages = [prose(n, 50)[:238] for n in range(500)]
    found = []
    for side in (10_000, 20_000):
        texts = [f"{prose(side + n, 20 + n % 7)} {p} {prose(side - n - 1, 20)}".encode() for n, p in enumerate(passages)]
        raw, at = b"".join(texts), np.r_[0, np.cumsum([*map(len, texts)])]
        found.append({(r, raw[a:b]) for r, a, b in zip(*substrings.chunk_bounds(np.frombuffer(raw, np.uint8), at))})
    assert {r for r, _ in found[0] & found[1]} == {*range(500)}
    assert len({len(chunk) for _, chunk in found[0]}) > 30  # sizes follow the text


def test_spans_take_the_smallest_first_document_of_each_byte():
    rng = np.random.default_rng(2)
    doc = np.sort(rng.integers(0, 9, 200))
    start, first = rng.integers(0, 900, 200), rng.integers(0, 5, 200)
    end = start + rng.integers(1, 90, 200)
    plain = {}
    for d, a, b, f in zip(doc, start, end, first):
        plain |= {(d, x): min(f, plain.get((d, x), f)) for x in range(a, b)}
    row, *spans = substrings.settled_spans(doc, start, end, first)
    found = [((doc[r], x), f) for r, a, b, f in zip(row, *spans) for x in range(a, b)]
    assert len(found) == len(plain) and dict(found) == plain


def test_license_places_and_labels(spark):
    mit = "Released under the MIT License. Also UNDER the mit-license"
    long = licenses.NOTICES["bsd"][0].split()
    broken = " ".join(long[:8] + ["extra"] + long[8:])
    table = frame(spark, [(1, mit), (2, "x " + broken), (3, "Apache License, Version 2.0 and CC BY-NC 4.0"), (4, "under mit the license"), *ODD])
    found = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 6, "mit")
    assert (found[2].n_base, found[2].first_word, found[2].base_labels, found[2].labels) == (0, None, "", "bsd")
    assert found[3].labels == "apache-2,cc-by-nc" and found[4].labels == "" and found[4].score == 0
    assert found[900].n_words == found[901].n_words == 0 and found[905].n_words == 30_000
    assert licenses.scan_licenses(table).count() == table.count() and licenses.scan_licenses(table.limit(0)).count() == 0


def test_quality_is_learned_from_structure(spark):
    good = [(n, prose(n, 60)) for n in range(300)]
    junk = [(300 + n, " ".join(w + "###" for w in prose(n, 60).split())) for n in range(300)]
    docs = frame(spark, good + junk + ODD)
    labels = spark.createDataFrame([(n, float(n < 300)) for n in range(600) if n % 5] + [(903, None)], "doc_id long, label double")
    scored = quality.score(docs.select("doc_id", "text", "score"), quality.train(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id < 600 and r.doc_id % 5 == 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 300) for r in held]) > 0.95
    blank = quality.score(docs.select("doc_id", "text"), quality.train(docs, labels.limit(0)))
    assert {r.score for r in blank.collect()} == {0.5}


def test_quality_reads_metadata(spark):
    docs = frame(spark, [(n, prose(1, 60)) for n in range(600)]).withColumn("n_chars", F.when(F.col("doc_id") % 2 == 0, 100).otherwise(90_000).cast("long"))
    labels = spark.createDataFrame([(n, float(n % 2 == 0)) for n in range(600)], "doc_id long, quality double")
    kept = {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()}
    assert np.mean([(n in kept) == (n % 2 == 0) for n in range(600) if crc32(str(n).encode()) % 5 == 0]) > 0.95


def test_pairwise_sum_identity():
    rng = np.random.default_rng(1)
    machine = quality.Machine(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    feature, value = np.array([0, 3, 7]), rng.random(3)
    pairs = sum(machine.vectors[feature[i]] @ machine.vectors[feature[j]] * value[i] * value[j] for i in range(3) for j in range(i))
    assert machine.margin(feature, value, np.array([0]))[0][0] == pytest.approx(0.5 + machine.weights[feature] @ value + pairs)


def test_languages_on_held_out_texts(spark):
    rng = np.random.default_rng(0)
    parts = {"aa": ["the", "ing", "tion", "er"], "bb": ["ción", "que", "los", "ado"]}  # made-up languages
    texts = [(n, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(60))) for n in range(400) for lang in ["aa" if n % 2 else "bb"]]
    docs = frame(spark, texts + ODD + [(906, "123 !?"), (907, "été")], {n: "aa" if n % 2 else "bb" for n in range(400)})
    network = language_id.train(docs.where("doc_id % 5 != 0"))
    found = {r.doc_id: r for r in language_id.predict(docs.select("doc_id", "text", "score"), network).collect()}
    assert np.mean([found[n].lang_pred == ("aa" if n % 2 else "bb") for n in range(0, 400, 5)]) > 0.97
    assert all(found[n].lang_pred == "und" and found[n].score == 0 for n in (900, 901, 902, 906)) and found[907].lang_pred != "und"
    assert {r.lang_pred for r in language_id.predict(docs.select("doc_id", "text"), language_id.train(docs.limit(0))).collect()} == {"und"}


def test_languages_of_any_size_are_drawn():
    assert language_id.drawn_below(10**13) > 0 and language_id.drawn_below(5) == language_id.DRAWS
    assert language_id.drawn_below(10**12) / language_id.DRAWS == pytest.approx(1e-9)


def test_split_is_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", keyed_bucket(F.col("id"), 7).alias("b")).collect()
    assert all(r.b == crc32(str(r.id).encode()) % 7 for r in rows)
