"""Values that the corpus jobs return, on small tables written for the test."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from framewise.llm import jobs
from framewise.llm.quality_model import SECTIONS, excerpt


def test_archived_pages_has_one_row_per_page_row(spark, scratch):
    """Made-up pages: one delivered twice, one with another text under the same id."""
    big, other = "<p>" + "b" * 200, "<p>" + "c" * 150
    rows = [(1, "u", big), (1, "u", big), (2, "v", big), (1, "u", other), (3, "w", other), (4, "x", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = jobs.archived_pages(spark, scratch).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    expected = [(i, len(h or ""), digest(h), "revisit" if i in (2, 3) else "response", 1 if i in (2, 3) else None) for i, _, h in rows]
    assert Counter(tuple(r)[:5] for r in got) == Counter(expected)


def test_repeated_passages_job_returns_the_kept_words(spark, scratch, documents, prose):
    passage, own = prose(60), prose(20)
    documents([" ".join(passage), " ".join(own + passage)]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.without_repeated_passages(spark, scratch).collect()}
    assert (rows[1].n_removed, rows[2].n_words, rows[2].n_removed) == (0, 80, 60)
    assert rows[2].kept_sha256 == hashlib.sha256(" ".join(own).encode()).hexdigest()


@pytest.mark.parametrize("size", [10, 100_000])
def test_long_texts_are_learned_from_in_passages_of_all_sections(documents, size):
    text = "".join(chr(97 + i * SECTIONS // size) for i in range(size))
    (row,) = documents([text]).select(excerpt(F.col("text"), 1024, 0).alias("text")).collect()
    assert row.text == text if size == 10 else row.text == "".join(c * 32 for c in "abcdefgh")
