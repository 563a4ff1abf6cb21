"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_dedup_stages_keep_one_of_a_document_delivered_again(spark, documents, prose):
    passage = prose(200)
    texts = [" ".join(prose(120)), " ".join(passage), " ".join(passage), " ".join(passage), " ".join(prose(90) + passage[:80])]
    docs = documents(texts, [1, 2, 2, None, 5])
    kept = corpus_pipeline.distinct_passages(spark, corpus_pipeline.distinct_documents(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert {r.doc_id: len(r.text.split()) for r in kept.collect()} == {1: 120, 2: 200, 5: 90}


def test_every_stage_keeps_clean_documents_and_the_last_packs_them(spark, documents, scratch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(150)).capitalize() + "." for _ in range(60)] + ["too short", "", None, "a b c " * 200]
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids <= set(range(1, 61))
    assert len(ids) >= 50
