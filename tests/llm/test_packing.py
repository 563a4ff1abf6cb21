import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from framewise.llm.packing import WordIds, pack, plan_best_fit, word_ids
from tests.llm.conftest import ODD_TEXTS

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_one_by_one(lengths, capacity):
    """Best-fit decreasing, piece by piece."""
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - n)
        else:
            room.append(capacity - n)
    return len(room)


@pytest.mark.parametrize("seed", range(30))
def test_plan_over_counts_equals_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 20, 64])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 300))] + [3] * rng.randint(0, 90)
    histogram = {n: lengths.count(n) for n in set(lengths)}
    filled, ranks = {}, {}
    for length, first, last, each, sequence, offset in plan_best_fit(histogram, capacity):
        for rank in range(first, last):
            at = offset + (rank - first) % each * length
            filled.setdefault(sequence + (rank - first) // each, []).append((at, length))
            ranks.setdefault(length, []).append(rank)
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    for places in filled.values():
        end = 0
        for at, length in sorted(places):
            assert at == end
            end += length
        assert end <= capacity
    assert len(filled) == best_fit_one_by_one(lengths, capacity)


def test_pieces_hold_every_id_and_fill_sequences_without_gaps(spark, documents, prose):
    rng = random.Random(1)
    texts = [" ".join(prose(rng.randrange(120))) for _ in range(150)] + ODD_TEXTS[:-1] + ["don't  stop \n 12,5 <|endoftext|> it's"] * 3
    got = pack(documents(texts), VOCABULARY, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in enumerate(texts, 1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = got[got.doc_id == doc_id].sort_values("piece")
        assert list(pieces.piece) == list(range(-(-len(ids) // 64)))
        for p in pieces.itertuples():
            part = ids[p.start : p.start + 64]
            assert (p.start, p.length, p.ids_crc32) == (64 * p.piece, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    for _, places in got.sort_values("offset").groupby("sequence_id"):
        assert list(places.offset) == [0, *places.length.cumsum()[:-1]]
        assert places.length.sum() <= 64
    assert got.sequence_id.nunique() == best_fit_one_by_one(list(got.length), 64)


def test_empty_table_and_rows_without_id(spark, documents):
    assert pack(documents([]), VOCABULARY).count() == 0
    got = pack(documents(["a", "a", "b"], [None, 2**60 + 1, 2**60 + 1]).withColumnRenamed("lang", "sequence_id"), VOCABULARY)
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 2**60 + 1, 2**60 + 1]


def test_accented_words_need_no_normalising_and_are_kept_between_tasks():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    vocabulary_json = tokenizer.to_str()
    letters = "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
    text = f"Déjà-vu, {letters} {letters.lower()} Straße!ÿ Ünder  ÇA*Ø"
    words = WordIds(vocabulary_json)
    words.normalizer = None
    assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert word_ids(vocabulary_json) is word_ids(vocabulary_json)


def test_the_plan_needs_no_python_workers(documents):
    packed = pack(documents(["one two", "three"]), VOCABULARY, 8)
    assert "LogicalRDD" not in packed._jdf.queryExecution().optimizedPlan().toString()
