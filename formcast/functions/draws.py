"""Reproducible random draws as Column expressions.

A draw depends only on a seed, a stream name and the row's key values, never on
partitioning or task order, so any repartitioning of a scenario frame gives the
same numbers and an SQL engine can reproduce them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast.functions.text_digests import digest_shares

TWO_POW_52 = float(2**52)
LOW_52_BITS = (1 << 52) - 1


def _key_cols(parts):
    return [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]


def keyed_uniform(seed: int, stream: str, *parts) -> Column:
    """Uniform in (0, 1) from the MD5 of 'seed|stream|part1|part2|...'.

    The first 13 hex digits of the digest form a 52-bit integer h, and the
    draw is (h + 0.5) / 2^52, so it is never exactly 0 or 1.
    """
    key = F.concat_ws("|", F.lit(str(seed)), F.lit(stream), *_key_cols(parts))
    h = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_uniforms(seed: int, streams: Sequence[str], *parts) -> Column:
    """The draws of :func:`keyed_uniform` from several streams: a struct with a field for each.

    For frames with very many rows. The text of the key is put together once, and digests are worked out for whole columns.
    """
    @F.arrow_udf(", ".join(f"`{stream}` double" for stream in streams))
    def shares(tails: pa.Array) -> pa.Array:
        found = digest_shares([f"{seed}|{stream}" for stream in streams], tails)
        return pa.StructArray.from_arrays([pa.array(column) for column in found], list(streams))

    return shares(F.concat_ws("|", F.lit(""), *_key_cols(parts)))


def fast_uniform(seed: int, stream: str, *parts) -> Column:
    """Uniform in (0, 1) from xxhash64 of the seed, stream and key values.

    Several times cheaper than the MD5 form; use it where draws need to be
    reproducible but not comparable with another engine.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(F.lit(seed), F.lit(stream), *cols)
    return (h.bitwiseAND(F.lit(LOW_52_BITS)).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def box_muller(u1: Column, u2: Column) -> Column:
    """Standard normal from two independent uniforms."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def bounded_round(value: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] and round half to even; null in gives null out."""
    clipped = F.least(F.greatest(value, F.lit(lo)), F.lit(hi))
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.bround(clipped, 0))
