"""Vector codes against k-means that compares all entries, on vectors made up for the tests."""

import math

import numpy as np

from formcast.llm.codebooks import coded_embeddings, compress_vectors


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-len(rows[0][1]) // parts)
    whole = np.zeros((len(rows), parts * width), np.int64)
    whole[:, : len(rows[0][1])] = np.floor(np.array([r[1] for r in rows]) * scale)
    whole = whole.reshape(len(rows), parts, width)
    books = whole[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([((whole[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        own = nearest()
        for p, e in np.ndindex(books.shape[:2]):
            if (own[:, p] == e).any():
                books[p, e] = whole[own[:, p] == e, p].sum(0) // (own[:, p] == e).sum()
    own = nearest()
    error = sum(((whole[:, p] - books[p][own[:, p]]) ** 2).sum(1) for p in range(parts))
    return sorted((r[0], bytes(o.astype(np.uint8)), int(e)) for r, o, e in zip(rows, own, error)), books


def test_codes_match_full_searches(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 10))
    even = [(n, (centres[n % 30] + 0.3 * rng.normal(size=10)).tolist()) for n in range(1_500)] + [(7_000 + n, [0.5] * 10) for n in range(300)]
    even += [(9_000, even[5][1]), (3, even[3][1])]  # an equal vector, and a repeated row
    short = [(20_000 + n, rng.normal(size=3).tolist()) for n in range(5)]
    odd = [(30_000, None), (30_001, [float("nan")] * 10), (30_002, [None] * 10), (30_003, [float("inf")] + [0.0] * 9)]
    rows = [(n, v, "clash") for n, v in even + short + odd]
    for rounds, entries in ((1, 16), (6, 32)):
        codes, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(4), 4, entries, rounds, 100)
        assert codes.columns == ["vec_id", "dimensions", "code", "error"]
        found, books = codes.collect(), books.collect()
        for length, given in ((10, even), (3, short)):
            want, want_books = plain_codes(given, 4, entries, rounds, 100)
            assert sorted((r.vec_id, bytes(r.code), r.error) for r in found if r.dimensions == length) == want
            assert {(b.part, b.entry): b.components for b in books if b.dimensions == length} == {(p, e): want_books[p, e].tolist() for p, e in np.ndindex(want_books.shape[:2])}
        assert len(found) == len(even) + len(short)


def test_registered_columns_and_no_vectors(spark, tmp_path):
    rows = [(n, [n / 10.0, -n / 7.0] * 16, None if n % 2 else 1) for n in range(70)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    vectors.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    found = coded_embeddings(spark, f"{tmp_path}/some").collect()
    assert len(found) == 70 and all(len(r.code) == 32 for r in found) and len({r.codebooks_sha256 for r in found}) == 1
    for odd in (0, 1):
        same = [r for r in found if r.vec_id % 2 == odd]
        assert {r.label_error for r in same} == {sum(r.error for r in same)}
    vectors.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert coded_embeddings(spark, f"{tmp_path}/none").count() == 0
