"""The byte labeller: gradients, held-out accuracy and odd rows."""

import random

import numpy as np

from punctuality.llm.language_id import ByteLabeller, held_out_languages, identify_languages, train_labeller
from tests.conftest import sf_dir
from tests.llm.texts import SCHEMA, odd_documents

# How far a text's probabilities may move because it is read in pieces.
TOLERANCE = 0.005


def test_gradients_match_differences():
    model = ByteLabeller(["x", "y", "z"], units=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    pieces, labels = rng.integers(0, 6, (5, 4)), np.array([0, 1, 2, 1])

    def loss():
        total, steps = 0.0, len(pieces)
        for lane, label in enumerate(labels):
            h, forward = np.zeros((3, 1)), []
            for t in range(steps):
                h = model._step("f", pieces[t, lane : lane + 1], h)[0]
                forward.append(h)
            h = np.zeros((3, 1))
            for t in range(steps - 1, -1, -1):
                h = model._step("b", pieces[t, lane : lane + 1], h)[0]
                total -= np.log(model._scores(forward[t], h)[label, 0])
        return total / pieces.size

    for name, grad in model._gradients(pieces, labels).items():
        for at in [tuple(rng.integers(0, min(n, 6)) for n in grad.shape) for _ in range(4)]:
            before = model.weights[name][at]
            model.weights[name][at] = before + 1e-4
            up = loss()
            model.weights[name][at] = before - 1e-4
            assert abs((up - loss()) / 2e-4 - grad[at]) < 1e-5, (name, at)
            model.weights[name][at] = before


def test_pieces_of_unequal_length_are_read_alone():
    model = ByteLabeller(["x", "y"])
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 256, n).astype(np.uint8) for n in (300, 0, 5, 128, 129, 1)]
    together = model.probabilities(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    for text, row in zip(texts, together):
        alone = model.probabilities(text, np.array([0, len(text)]))[0]
        assert np.allclose(alone, row, atol=1e-5)
        assert abs(row.sum() - (len(text) > 0)) < 1e-5


def uncut(model, text):
    """The mean probabilities of a text that is read in one go."""
    forward, h = [], np.zeros((model.units, 1), np.float32)
    for x in text:
        h = model._step("f", np.array([x]), h)[0]
        forward.append(h)
    total, h = 0, np.zeros((model.units, 1), np.float32)
    for x, there in zip(text[::-1], forward[::-1]):
        h = model._step("b", np.array([x]), h)[0]
        total += model._scores(there, h)[:, 0]
    return total / len(text)


def test_labels_do_not_depend_on_where_pieces_begin(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    model = train_labeller(docs)
    texts = [r.text.encode() for r in docs.where("length(text) > 600").orderBy("doc_id").limit(40).collect()]
    for text in texts:
        read = np.frombuffer(text, np.uint8)
        assert np.abs(model.probabilities(read, np.array([0, len(read)]))[0] - uncut(model, read)).max() < TOLERANCE


def test_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    found = held_out_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 150
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.97


def test_odd_rows(spark):
    rng = random.Random(2)  # two made-up languages
    known = [(i, "".join(rng.choice("abc " if i % 2 else "xyzé ") for _ in range(200)), "abc" if i % 2 else "xyz") for i in range(40)]
    model = train_labeller(spark.createDataFrame([*known, (90, None, "abc"), (91, "q", None), (92, "", "no")], "id long, text string, lang string"), steps=60)
    assert model.languages == ["abc", "xyz"]
    docs = spark.createDataFrame([*odd_documents(), (500, "abcabcab cabc abca", None, None, None, "old", 1)], SCHEMA)
    found = identify_languages(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "_row", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.score <= 1
    assert next(r for r in rows if r.doc_id == 500).lang_pred == "abc"
    untaught = identify_languages(docs, train_labeller(docs.where("false")))
    assert {(r.lang_pred, r.score) for r in untaught.collect()} == {("und", 0.0)}
    assert identify_languages(docs.where("false"), model).collect() == []
