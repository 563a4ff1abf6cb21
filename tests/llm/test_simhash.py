import random

import xxhash

from framewise.llm.components import connected_components
from framewise.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_links
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text, n=3):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in low.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    """Smallest reachable node, by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_follow_their_definition(prose):
    for text in [*ODD_TEXTS[:-1], " ".join(prose(500)), "The THE the\nthe", "İ Á"]:
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_links_connect_the_same_codes_as_all_pairs(spark):
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(12)}
    for _ in range(60):  # chains of small changes
        code = rng.choice(sorted(codes))
        for _ in range(rng.randint(1, 4)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    table = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    for bits in (0, 1, 2, 3):
        links = [(r.a, r.b) for r in near_links(table, bits).collect()]
        assert all(a != b and ((a ^ b) % 2**64).bit_count() <= bits for a, b in links)
        linked = {*links, *((b, a) for a, b in links)}
        expected = components(signed, lambda a, b, m=bits: ((a ^ b) % 2**64).bit_count() <= m)
        assert components(signed, lambda a, b, found=linked: (a, b) in found) == expected


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 203), 200)}


def test_groups_and_the_document_kept(spark, documents, prose):
    base = prose(400)
    near = [*base[:200], "changed", *base[201:]]
    texts = [" ".join(prose(300)), " ".join(base), " ".join(near), " ".join(base).upper(), None, "", " ".join(prose(200)), " ".join(base)]
    docs = documents(texts).withColumnRenamed("source", "component_id")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert expected[4] == expected[8] == 2 and expected[6] == 5
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_empty_table_and_rows_without_id(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    docs = documents(["same text here", "same text here", "other words entirely now"], [None, 5, None])
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(None, 5), (5, 5), (None, None)}
    assert sorted((r.doc_id or 0, r.text) for r in keep_one_of_each(docs).collect()) == [(0, "other words entirely now"), (5, "same text here")]
    thrice = documents(["same text here"] * 3, [7, 7, None])
    assert [r.doc_id for r in keep_one_of_each(thrice).collect()] == [7]
