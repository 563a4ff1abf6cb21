import random

import numpy as np

from framewise.llm.quality_model import CHUNK, WIDTH, fit, score, train
from tests.llm.conftest import ODD_TEXTS


def test_peaks_cover_the_whole_text():
    network = train([b"ab" * 300, b"xy" * 300], [0, 1], epochs=1)
    data = bytes(random.Random(1).randrange(256) for _ in range(CHUNK * 150 + 77))
    x = np.frombuffer(data, np.uint8)
    response = sum(network.filters[k][x[k : len(x) - WIDTH + 1 + k]] for k in range(WIDTH))
    expected = [response[s : s + CHUNK].max(axis=0) for s in range(0, len(response), CHUNK)]
    peaks, places = network.chunk_peaks(data, with_places=True)
    assert np.allclose(peaks, expected, atol=1e-5)
    assert np.allclose(response[places, np.arange(response.shape[1])], peaks, atol=1e-5)


def test_held_out_texts_are_told_apart(spark, documents, prose):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        words = prose(rng.randint(5, 300), 400)
        good = i % 4 > 0
        texts.append(" ".join(words) + "." if good else " ".join(w + rng.choice(["$$$", "%%%"]) for w in words))
        labels.append((i + 1, int(good)))
    docs = documents(texts + ODD_TEXTS)
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (5000, 0), (2, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in score(docs, fit(docs, known, rows_per_label=80)).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS)
    assert all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i], label) for i, label in labels if i % 3 == 0]
    assert np.mean([(s >= 0.5) == label for s, label in held]) > 0.97


def test_without_labels_or_rows(spark, documents):
    docs = documents(["a", None])
    nothing = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in score(docs, fit(docs, nothing)).collect()] == [0.5, 0.5]
    assert score(documents([]), fit(docs, nothing)).count() == 0
