"""Toxicity scores judged on documents held out of training. All texts and
labels are made up for the test."""

import random

import numpy as np
import pytest

from tablekit.llm import toxicity

WORDS = [a + b for a in "ba ko mi ru te".split() for b in "lan der sto pim gar".split()]
SCHEMA = "doc_id bigint, text string, score string, toxic string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 200))]
        toxic = i % 6 == 0
        if toxic:
            for at in rng.sample(range(len(words)), 1 + len(words) // 40):
                words[at] = rng.choice(["vilescum", "vilefool", "rotter"])
        docs.append((i, " ".join(words).title(), "x", None))
        # nothing is confirmed to be clean
        if i % 12 == 0:
            labels.append((i, 1))
    docs += [(900, None, None, None), (901, "", None, None), (None, "rotter", None, None), docs[1], docs[1]]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    seen = "doc_id % 5 != 1"
    model = toxicity.train(docs.where(seen), labels.where(seen), prior=1 / 6)
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 905 and all(0 <= r["score"] <= 1 for r in found)
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 900 and r["doc_id"] % 5 == 1]
    toxic = [r["predicted"] for r in held_out if r["doc_id"] % 6 == 0]
    clean = [r["predicted"] for r in held_out if r["doc_id"] % 6]
    assert len(toxic) == 30 and sum(toxic) >= 28 and sum(clean) <= 2
    assert {r["predicted"] for r in found if r["doc_id"] in (900, 901)} == {0}


def test_without_labels_or_documents(spark, tables):
    docs, labels = tables
    model = toxicity.train(docs, labels.limit(0))
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_the_classifier_estimates_the_toxic_share():
    """With one term that half of the toxic and a tenth of all texts hold, where a
    tenth is toxic, half of the texts with it are toxic."""
    toxic = np.array([[1.0]] * 50 + [[0.0]] * 50)
    mixed = np.array([[1.0]] * 100 + [[0.0]] * 900)
    weights, bias = toxicity.fit_classifier(toxic, mixed, 0.1, penalty=0.0, steps=2000)
    assert abs(1 / (1 + np.exp(-weights[0] - bias)) - 0.5) < 0.02
    assert abs(1 / (1 + np.exp(-bias)) - 0.05 / 0.9) < 0.01
