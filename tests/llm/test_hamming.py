import random

import pytest

from framewise.llm.hamming import sign_code, top_k


@pytest.mark.parametrize(("segments", "k", "block_codes"), [(4, 5, 8192), (8, 3, 60)])
def test_neighbours_equal_a_search_of_all_pairs(spark, segments, k, block_codes):
    rng = random.Random(segments)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = {}
    for i in range(300):
        code = rng.choice(centres)
        for _ in range(rng.randrange(25)):
            code ^= 1 << rng.randrange(64)
        codes[i] = code
    codes |= dict.fromkeys(range(300, 360), centres[0])
    signed = {i: c - 2**64 if c >= 2**63 else c for i, c in codes.items()}
    vectors = spark.createDataFrame([*signed.items(), (5, signed[5]), (None, 1), (999, None)], "id long, code long")
    got = {}
    for r in top_k(vectors, vectors.where("id % 20 = 0"), k, segments, block_codes).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.distance, r.neighbour_id))
    assert sorted(got) == list(range(0, 360, 20))
    for q, rows in got.items():
        near = sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:k]
        assert sorted(rows) == [(n, *x) for n, x in enumerate(near, 1)]


def test_few_rows_and_none(spark):
    vectors = spark.createDataFrame([(0, 5), (1, -1)], "id long, code long")
    assert [(r.query_id, r.neighbour_id) for r in top_k(vectors, vectors.where("id = 0"), 10).collect()] == [(0, 1)]
    assert top_k(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_sign_codes(spark):
    rows = [([1.0] + [-1.0] * 62 + [2.0],), ([0.0] * 64,), (None,), ([1.0],), ([None] * 64,)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(sign_code(table.v)).collect()] == [1 - 2**63, 0, None, None, None]
