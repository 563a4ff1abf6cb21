import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from framewise.llm.alignment import STATS, align_tokens, byte_alphabet
from framewise.llm.perfect_hash import PerfectHash, hash_bucket, spread
from tests.llm.conftest import ODD_TEXTS

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made up: white space of all kinds, special tokens as text, the sign that stands for a space.
TEXTS = [
    *ODD_TEXTS[:-1],
    " leading", "trailing ", "two  spaces\n\n  and\tmore \n lines ", "don't we'll 12,5 x=y; naïve",
    "<|endoftext|> <s> </s> <unk>", "a ▁ b ▁c", "日本語 テキスト ½ ﬁ", "the cat and the hat", "the cat", "nul \x00 here \x1c there",
]


def plain_alignment(texts):
    """Stats of each text, token by token over whole texts."""
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    alphabet = byte_alphabet()
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    linked, groups, sizes = [], [], []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a, bytes_b = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a], [piece(i) for i in ids_b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        spans = [list(zip([0, *ends], ends, ids, strict=False)) for ends, ids in ((ends_a, ids_a), (ends_b, ids_b))]
        linked.append([(i, j) for s, e, i in spans[0] for u, v, j in spans[1] if s < v and u < e])
        cuts = sorted({*ends_a} & {*ends_b})
        inside = lambda side, s, e: ",".join(str(i) for _, end, i in spans[side] if s < end <= e)
        groups.append(";".join(f"{inside(0, s, e)}|{inside(1, s, e)}" for s, e in zip([0, *cuts], cuts, strict=False)))
        sizes.append((len(ids_a), len(ids_b), len(cuts)))
    counts = Counter(x for links in linked for x in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (*size, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for size, links, g in zip(sizes, linked, groups, strict=True)
    ]


@pytest.mark.parametrize("held_pairs", [1 << 20, 20])
def test_alignment_equals_token_by_token_alignment(spark, documents, prose, held_pairs):
    texts = [*TEXTS, *TEXTS[-4:], *(" ".join(prose(60)) for _ in range(5))]
    ids = [None, 2, 2, *range(4, len(texts) + 1)]
    rows = align_tokens(documents(texts, ids).withColumnRenamed("source", "row"), BYTE_LEVEL, PIECES, held_pairs).collect()
    key = lambda r: (r[0] or 0, *r[1:])
    expected = [(i, *stats) for i, stats in zip(ids, plain_alignment(texts), strict=True)]
    assert sorted(map(tuple, rows), key=key) == sorted(expected, key=key)
    assert sum(r.n_a > 0 for r in rows) > 15


def test_empty_table(spark, documents):
    got = align_tokens(documents([]), BYTE_LEVEL, PIECES)
    assert got.columns == ["doc_id", *STATS, "groups_sha256"]
    assert got.count() == 0


def test_perfect_hash_numbers_its_keys_and_knows_no_others():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 62, 20_000))
    buckets = 7
    bucket = spread(keys) % buckets
    index = pa.concat_tables(hash_bucket(pa.table({"bucket": bucket[bucket == i], "pair": keys[bucket == i]})) for i in range(buckets))
    table = PerfectHash(index, 0, buckets - 1, buckets)
    slots = table.slots(keys)
    assert sorted(slots) == list(range(len(keys)))
    assert (table.keys[slots] == keys).all()
    assert (table.slots(keys + (1 << 62)) == -1).all()
    part = PerfectHash(index.filter(pa.array([r in (2, 3) for r in index.column("bucket").to_pylist()])), 2, 3, buckets)
    here = (bucket == 2) | (bucket == 3)
    assert sorted(part.slots(keys[here])) == list(range(here.sum()))
    assert (part.slots(keys[~here]) == -1).all()
