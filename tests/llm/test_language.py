import random

import numpy as np

from nestframe.llm.language import fit_temperature, identify_language, train_language_model
from tests.llm.corpus import sentence

#: Letters that stand for three made-up languages.
LETTERS = {"aa": "aeiostnrml", "bb": "aeiouäßkschn", "cc": "жишалоктенр"}
SCHEMA = "doc_id long, text string, lang string, lang_pred string"


def _rows(seed, count):
    rng = random.Random(seed)
    return [(i, sentence(rng, rng.randint(4, 60), LETTERS[lang]), lang, "x") for i, lang in enumerate(rng.choice(list(LETTERS)) for _ in range(count))]


def test_accuracy_on_unseen_texts(spark):
    taught = _rows(1, 400) + [(9000, None, "aa", "x"), (9001, "", "bb", "x"), (9002, "123", "cc", "x"), (9003, "ohne", None, "x")]
    model = train_language_model(spark.createDataFrame(taught, SCHEMA))
    assert np.count_nonzero(model.weights) < 0.2 * model.weights.size
    odd = [(5000, None, None, "x"), (5001, "", None, "x"), (5002, "12 + 3 = 15 ²", None, "x"), (5003, sentence(random.Random(1), 50_000), None, "x")]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(_rows(2, 300) + odd, SCHEMA), model).collect()}
    assert len(got) == 304 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in _rows(2, 300)) >= 290
    assert [got[i].lang_pred for i in range(5000, 5004)] == ["und", "und", "und", "aa"]


def test_temperature_makes_scores_honest():
    rng = np.random.default_rng(0)
    scores = rng.standard_normal((4000, 3))
    chances = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
    labels = np.array([rng.choice(3, p=p) for p in chances])
    assert abs(fit_temperature(scores * 5, labels) - 5) < 0.6


def test_nothing_to_learn_from(spark):
    model = train_language_model(spark.createDataFrame([], SCHEMA))
    got = identify_language(spark.createDataFrame(_rows(2, 3), SCHEMA), model).collect()
    assert {r.lang_pred for r in got} == {"und"}
