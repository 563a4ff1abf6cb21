import pytest
from pyspark.sql import functions as F

from framewise.llm.sharding import permuted, shuffled_shards


@pytest.mark.parametrize("total", [1, 2, 3, 10, 97, 1000, 1023])
def test_numbers_are_permuted(spark, total):
    got = [r[0] for r in spark.range(total).select(permuted(F.col("id"), total, seed=5)).collect()]
    assert sorted(got) == list(range(total))
    if total > 90:
        assert got != sorted(got)
        assert got != [r[0] for r in spark.range(total).select(permuted(F.col("id"), total, seed=6)).collect()]


def test_shards_are_even_gapless_and_reproducible(spark, documents):
    docs = documents([f"t{i}" for i in range(500)] + ["same"] * 300 + [None], [*range(799), None, None]).withColumnRenamed("lang", "shard")
    one = shuffled_shards(docs, ["doc_id", "text"], 7, seed=1)
    assert one.columns == ["doc_id", "text", "source", "n_chars", "shard", "slot"]
    rows = one.collect()
    assert len(rows) == 801
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffled_shards(docs.repartition(5), ["doc_id", "text"], 7, seed=1)
    key = lambda r: (str(r.doc_id), str(r.text), r.shard, r.slot)
    assert sorted(map(key, rows)) == sorted(map(key, again.collect()))
    assert shuffled_shards(documents([]), ["doc_id"], 7).count() == 0
