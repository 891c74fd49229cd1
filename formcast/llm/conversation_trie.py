"""Prefix trie of conversations that are put together from the head of one conversation and the rest of another.

The texts are never put together. Every sequence of turns has a fingerprint that two sequences' fingerprints and lengths combine to, so
the fingerprint of each prefix of a composed conversation follows from those of stored turns: the head of its base, and its own turns
after a cut. Prefixes with equal fingerprints are one node. That they are equal is then verified: node by node through
the one above, and turn by turn against the stored texts. Should two differ, the fingerprints are made longer and the work starts again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common import read_table, small_enough, written
from formcast.operators.ordering import with_places, with_running_sums

#: Fingerprints are a few numbers below this prime, each with a base of its own, so that products fit in a long.
PRIME = (1 << 31) - 1
BASES = [1_234_567_891, 987_654_323, 192_837_465, 2_046_813_579, 564_738_291, 1_357_924_680, 777_666_555, 1_020_304_051]


def _power(base: int, exponent: Column) -> Column:
    """base ** exponent modulo PRIME, from tables of powers for each eight bits of the exponent."""
    product = F.lit(1).cast("long")
    for shift in range(0, 40, 8):
        powers = F.expr(f"array({','.join(f'{pow(base, n << shift, PRIME)}L' for n in range(256))})")
        product = product * F.get(powers, F.shiftright(exponent, shift).bitwiseAND(255).cast("int")) % PRIME
    return product


def _hashed(turns: DataFrame, lanes: int) -> DataFrame:
    """Turns with null role and text made empty, and a hash of both in ``said0``, ``said1`` and so on."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null")
    return turns.select("*", *((F.pmod(F.xxhash64(F.lit(n), "role", "text"), F.lit(PRIME - 1)) + 1).alias(f"said{n}") for n in range(lanes)))


def _stored_prefixes(turns: DataFrame, lanes: int) -> DataFrame:
    """Each stored turn with its place, and the fingerprint and words of its conversation up to it.

    ``sum`` is the fingerprint, and ``last`` is what this turn adds to it: its hash times the base to the power of its place.
    """
    words = F.size(F.array_remove(F.split("text", r"[ \t\n\x0B\f\r]+"), "")).cast("long").alias("own_words")
    narrow = turns.select("conv_id", "turn", "role", F.substring("text", 1, 64).alias("start"), words, *(f"said{n}" for n in range(lanes)))
    placed = with_places(narrow, ["conv_id"], ["turn", "role", "start", *(f"said{n}" for n in range(lanes))])
    placed = placed.withColumns({f"last{n}": F.col(f"said{n}") * _power(BASES[n], F.col("place")) % PRIME for n in range(lanes)})
    summed = with_running_sums(placed, ["conv_id"], "place", {"words": F.col("own_words"), **{f"sum{n}": F.col(f"last{n}") for n in range(lanes)}})
    summed = summed.withColumns({f"sum{n}": F.col(f"sum{n}") % PRIME for n in range(lanes)})
    return written(summed.select("conv_id", "place", "words", "own_words", *(f"{kind}{n}" for n in range(lanes) for kind in ("said", "last", "sum"))), "turn-prefixes")


def _members(stored: DataFrame, plan: DataFrame, lanes: int) -> tuple[DataFrame, DataFrame]:
    """One row for each prefix of each composed conversation, the empty one included; and one for each conversation."""
    sums, lasts = [f"sum{n}" for n in range(lanes)], [f"last{n}" for n in range(lanes)]
    base = stored.select(F.col("conv_id").alias("base_id"), "place", "words", "own_words", *sums, *lasts)
    heads = plan.join(base, "base_id").where("place <= head")
    joint = heads.groupBy("conv_id").agg(F.max(F.struct("place", "words", *sums)).alias("joint"))
    cut = plan.join(stored.withColumnRenamed("place", "head"), ["conv_id", "head"]).select("conv_id", F.struct("words", *sums).alias("cut"))
    size = stored.groupBy("conv_id").agg(F.max(F.struct("place", "words")).alias("whole"))
    plan = plan.join(joint, "conv_id", "left").join(cut, "conv_id", "left").join(size, "conv_id", "left")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    own = F.greatest(zero("whole.place") - F.col("head"), F.lit(0))
    rest = F.when(own > 0, F.col("whole.words") - zero("cut.words")).otherwise(0)
    plan = plan.select("conv_id", "head", zero("joint.place").alias("joined"), zero("joint.words").alias("words_joined"), zero("cut.words").alias("words_cut"),
                       *(zero(f"joint.{s}").alias(f"joint_{s}") for s in sums), *(zero(f"cut.{s}").alias(f"cut_{s}") for s in sums),
                       (zero("joint.place") + own).alias("length"), (zero("joint.words") + rest).alias("total_words"))
    plan = written(plan, "conversation-joints")

    array = lambda columns: F.array(*(F.pmod(c, F.lit(PRIME)) for c in columns))
    root = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), array([F.lit(0).cast("long")] * lanes).alias("node"), F.lit(0).cast("long").alias("words_before"), array([F.lit(0).cast("long")] * lanes).alias("above"))
    head = heads.select("conv_id", F.col("place").alias("depth"), array(map(F.col, sums)).alias("node"), (F.col("words") - F.col("own_words")).alias("words_before"),
                        array(F.col(s) - F.col(l) for s, l in zip(sums, lasts)).alias("above"))
    # Own turns move from behind the cut to behind the head: by a power that can be negative, and is taken modulo PRIME - 1.
    suffix = stored.join(small_enough(plan, 500_000), "conv_id").where("place > head")
    moved = lambda n: _power(BASES[n], F.pmod(F.col("joined") - F.col("head"), F.lit(PRIME - 1)))
    joined = suffix.withColumns({f"_moved{n}": moved(n) for n in range(lanes)})
    node = [F.col(f"joint_sum{n}") + F.col(f"_moved{n}") * F.pmod(F.col(f"sum{n}") - F.col(f"cut_sum{n}"), F.lit(PRIME)) % PRIME for n in range(lanes)]
    suffix = joined.select("conv_id", (F.col("place") - F.col("head") + F.col("joined")).alias("depth"), array(node).alias("node"),
                           (F.col("words_joined") + F.col("words") - F.col("words_cut") - F.col("own_words")).alias("words_before"),
                           array(c - F.col(f"_moved{n}") * F.col(f"last{n}") % PRIME for n, c in enumerate(node)).alias("above"))
    return written(root.unionAll(head).unionAll(suffix), "conversation-prefixes"), plan.select("conv_id", "length", "total_words")


def _turns_clash(turns: DataFrame, stored: DataFrame, lanes: int) -> bool:
    """Whether two turns of equal hash differ in role or text."""
    said = [f"said{n}" for n in range(lanes)]
    repeated = written(stored.groupBy(*said).count().where("count > 1").select(*said), "repeated-turns")
    texts = turns.join(small_enough(repeated, 500_000), said, "left_semi").select(*said, "role", "text").distinct()
    return not texts.groupBy(*said).count().where("count > 1").isEmpty()


def conversation_trie(turns: DataFrame, plan: DataFrame, lanes: int = 4) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie over composed conversations, and the node at which each of them ends.

    ``turns`` has conv_id, turn, role and text; ``plan`` has one row for each composed conversation: conv_id, base_id and head. It is the first
    ``head`` turns of ``base_id`` (all if it has fewer, none if it is absent) and then the turns of ``conv_id`` after its own first ``head``.

    Nodes have ``node`` and ``depth`` as their key; ``conv_id``, the smallest conversation that starts with them, and ``parent_conv_id`` that of
    the node above; ``n_convs``, ``n_children`` and ``n_leaves`` (childless nodes from here down); and ``saved_tokens``, the words that storing each
    node below and including this one once saves. The second frame has conv_id, node and depth.

    A null role or text is empty. Turns are ordered by turn, null first, then role and text; repeated turns all count. Turns without conv_id
    belong to no conversation. An empty plan gives an empty trie.
    """
    plan = plan.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("base_id").cast("long").alias("base_id"), F.col("head").cast("long").alias("head"))
    hashed = _hashed(turns, lanes)
    stored = _stored_prefixes(hashed, lanes)
    members, convs = _members(stored, plan, lanes)
    key, above = ["depth", "node"], [F.get("above", F.lit(n)) for n in range(lanes)]
    ends = members.join(small_enough(convs, 500_000), "conv_id").withColumn("ends", (F.col("depth") == F.col("length")).cast("long"))
    nodes = ends.groupBy(*key).agg(
        F.min(F.struct("conv_id", "words_before")).alias("first"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"),
        F.array(*map(F.min, above)).alias("above"), F.array(*map(F.max, above)).alias("_above"))
    nodes = written(nodes.select(*key, "first.*", "n_convs", "n_ends", "above", (F.col("above") != F.col("_above")).alias("clash")), "trie-nodes")
    if not nodes.where("clash").isEmpty() or _turns_clash(hashed, stored, lanes):
        return conversation_trie(turns, plan, lanes + 2)

    # Each node counts for the smallest conversation in it. From some depth on, that is one and the same down to its end.
    leads = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "words_before")).alias("lead"), F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf"))
    leads = convs.join(leads, "conv_id", "left").select(
        "conv_id", "length", F.col("lead.depth").alias("lead"), F.coalesce("lead.words_before", "total_words").alias("words_shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    leads = written(leads, "trie-leads")
    child = (F.col("lead") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))
    counts = members.join(small_enough(leads, 500_000), "conv_id").groupBy(*key).agg(
        F.sum(F.coalesce(child, F.lit(False)).cast("long")).alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("words_shared") - F.col("words_before"), F.lit(0))).alias("saved_tokens"))

    # The node above has the same smallest conversation, but for the first node that a conversation leads.
    placed = nodes.join(small_enough(leads.select("conv_id", "lead"), 500_000), "conv_id").select(*key, "conv_id", "n_convs", "above", "lead")
    shared = nodes.where("n_convs > 1").select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    first = placed.where("lead = depth and depth > 0").join(small_enough(shared, 500_000), ["depth", "above"])
    others = placed.where("lead < depth or depth = 0").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    columns = [*key, "conv_id", "parent_conv_id", "n_convs"]
    return first.select(*columns).unionAll(others.select(*columns)).join(counts, key), ends.where("ends = 1").select("conv_id", *key)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conv_ids of each node, from rows sorted by node and conv_id; no list is held whole."""
    names, open_key, digest = ["depth", "node", "ends_sha256"], None, None
    for batch in batches:
        done = []
        for depth, node, conv in zip(*(batch.column(name).to_pylist() for name in ("depth", "node", "conv_id"))):
            if open_key != (depth, node):
                if open_key:
                    done.append((*open_key, digest.hexdigest()))
                open_key, digest = (depth, node), hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], _DIGESTS)
    if open_key:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*open_key, digest.hexdigest())))], _DIGESTS)


_DIGESTS = pa.schema([("depth", pa.int64()), ("node", pa.list_(pa.int64())), ("ends_sha256", pa.string())])


def shared_heads(spark: SparkSession, root: str) -> DataFrame:
    """Trie of all conversations when each starts with up to three turns of the first conversation of its twenty."""
    turns = read_table(spark, root, "conversations")
    conv = F.col("conv_id")
    plan = turns.select("conv_id").where(conv.isNotNull()).distinct().select(conv, (conv - conv % 20).alias("base_id"), (F.crc32(conv.cast("string").cast("binary")) % 4).alias("head"))
    nodes, ends = conversation_trie(turns, written(plan, "conversation-plan"))
    digests = ends.repartition("depth", "node").sortWithinPartitions("depth", "node", "conv_id").mapInArrow(_digests, "depth long, node array<long>, ends_sha256 string")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(digests, ["depth", "node"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
