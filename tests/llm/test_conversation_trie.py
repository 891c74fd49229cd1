"""The trie of composed conversations against one built from whole texts. All turns are made up for the tests."""

import hashlib
import random
import zlib

import pytest

from formcast.llm import conversation_trie
from formcast.llm.conversation_trie import shared_heads

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows):
    """Build every conversation's texts and count over all of its prefixes."""
    stored, ends, members = {}, {}, {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        stored.setdefault(conv, []).append((role or "", text or ""))
    for conv, turns in stored.items():
        head = zlib.crc32(str(conv).encode()) % 4
        built = tuple(stored.get(conv - conv % 20, [])[:head] + turns[head:])
        for depth in range(len(built) + 1):
            members.setdefault(built[:depth], []).append(conv)
        ends.setdefault(built, []).append(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved, digest))
    return sorted(found)


def made_up_turns():
    rng = random.Random(6)
    rows = []
    for conv in [c for c in range(130) if c not in (20, 41)]:  # conversations 21 to 39 have no base
        texts = [rng.choice(["hello there", "yes", "tell me more", "", None]) if rng.random() < 0.7 else f"only {conv} {n}" for n in range(rng.randrange(1, 9))]
        rows += [(conv, n, rng.choice(["user", None]) if n % 2 else "user", text, "clash") for n, text in enumerate(texts)]
    rows += [(7, None, "user", "early", ""), (7, None, "user", "early", ""), (9, 0, "user", "again", ""), (9, 0, "system", "again", "")]
    return rows + [(60, n, "user", "yes", "") for n in range(10, 60)] + [(61, n, "user", "yes", "") for n in range(10, 60)]


@pytest.mark.parametrize("prime", [conversation_trie.PRIME, 251])
def test_trie_matches_whole_texts(spark, tmp_path, monkeypatch, prime):
    """Fingerprints below a small prime clash at first, and have to become longer."""
    monkeypatch.setattr(conversation_trie, "PRIME", prime)
    if prime == 251:
        whole = conversation_trie.conversation_trie
        tried = []
        monkeypatch.setattr(conversation_trie, "conversation_trie", lambda turns, plan, lanes=1: tried.append(lanes) or whole(turns, plan, lanes))
    rows = made_up_turns()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/conversations.parquet")
    assert sorted(map(tuple, shared_heads(spark, str(tmp_path)).collect())) == plain_trie(rows)
    assert prime != 251 or len(tried) > 1


def test_no_turns_and_turns_without_conversation(spark, tmp_path):
    turns = spark.createDataFrame([(None, 1, "user", "lost", "")], SCHEMA)
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    assert shared_heads(spark, str(tmp_path)).count() == 0
