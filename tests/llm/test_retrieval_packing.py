import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from framewise.llm.retrieval_packing import B, K1, InvertedIndex, pack_with_neighbours
from tests.llm.conftest import ODD_TEXTS

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_has_one_place_in_sequences_without_padding(spark, documents, prose):
    rng = random.Random(2)
    texts = [" ".join(prose(rng.randrange(90))) for _ in range(900)] + ODD_TEXTS[:-1] + [" ".join(prose(400))] * 3
    docs = documents(texts).withColumnRenamed("lang", "topic").withColumnRenamed("source", "ids")
    got = pack_with_neighbours(docs, VOCABULARY, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in enumerate(texts, 1):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        end = 0
        for p in got[got.doc_id == doc_id].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (end, len(ids))
            end += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : end].tobytes())
        assert end == len(ids)
    for _, places in got.sort_values("offset").groupby("sequence_id"):
        assert list(places.offset) == [0, *places.length.cumsum()[:-1]]
        assert places.length.sum() in (1, 2, 4, 8, 16, 32, 64)
    assert (got.groupby("sequence_id").length.sum() == 64).mean() > 0.9


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, 40, rng.integers(1, 60)) for _ in range(50)]
    index, mean = InvertedIndex(documents), np.mean([len(d) for d in documents])
    query = np.array([1, 5, 5, 39, 77])
    expected = np.zeros(50)
    for term in {1, 5, 39, 77}:
        having = sum(term in d for d in documents)
        rarity = max(0.0, np.log((50 - having + 0.5) / (having + 0.5)))
        for i, d in enumerate(documents):
            times = (d == term).sum()
            expected[i] += rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * len(d) / mean))
    assert np.allclose(index.scores(query), expected)


def test_similar_documents_share_sequences(spark, documents):
    """Documents on one of ten made-up subjects, in mixed order, meet their own kind."""
    rng = random.Random(4)
    subjects = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)] for _ in range(10)]
    texts = [" ".join(rng.choices(subjects[i % 10], k=12)) for i in range(400)]
    got = pack_with_neighbours(documents(texts), VOCABULARY, capacity=256).toPandas()
    pairs = got.merge(got, on="sequence_id").query("doc_id_x < doc_id_y")
    assert (pairs.doc_id_x % 10 == pairs.doc_id_y % 10).mean() > 0.6


def test_empty_table_and_rows_without_id(spark, documents):
    assert pack_with_neighbours(documents([]), VOCABULARY).count() == 0
    got = pack_with_neighbours(documents(["a", "a", "b"], [None, 2**60 + 1, 2**60 + 1]), VOCABULARY)
    assert sorted({r.doc_id or 0 for r in got.collect()}) == [0, 2**60 + 1]
