"""Reading disguised words and scoring toxicity. All texts, words and labels are invented for the tests."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from regioncast.llm import toxicity

MILD = ["river", "stone", "garden", "window", "morning", "letter", "silver", "market", "summer", "paper", "bridge", "yellow"]
HARSH = ["zorgle", "blimbat", "krottis"]
DISGUISED = {"zorgle": ["z0rgle", "z o r g l e", "zorrrgle", "zorg1e"], "blimbat": ["bl1mb@t", "b.l.i.m.b.a.t", "blimbaaat"], "krottis": ["kr0tti$", "k r o t t i s", "krott!s"]}


def _texts(seed, count, disguise):
    rng, rows = np.random.default_rng(seed), []
    for i in range(count):
        words, toxic = rng.choice(MILD, 60).tolist(), int(i % 4 == 0)
        if toxic:
            word = HARSH[i // 4 % 3]
            words[int(rng.integers(60))] = rng.choice(DISGUISED[word]) if disguise else word
        rows.append((i, " ".join(words) + ".", toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(_texts(1, 400, False), "doc_id long, text string, toxic int")
    return toxicity.letter_model(toxicity.letter_counts(docs).toPandas())


def test_letter_counts_cover_all_texts(spark):
    docs = spark.createDataFrame([("Ab ab,",), ("ab",), (None,), ("",)], "text string").repartition(3)
    at = {c: i for i, c in enumerate(toxicity.ALPHABET)}
    gram = lambda text: at[text[0]] << 12 | at[text[1]] << 6 | at[text[2]]
    found = {r.gram: r.n for r in toxicity.letter_counts(docs).collect()}
    assert found[gram(" ab")] == found[gram("ab ")] == 3


def test_disguised_words_are_read(spark, model):
    for word, forms in DISGUISED.items():
        docs = spark.createDataFrame([(f"The {form} by the River",) for form in forms], "text string")
        assert {r.restored for r in toxicity.restore_texts(docs, model).collect()} == {f"the {word} by the river"}


def test_plain_texts_stay(spark, model):
    texts = ["a silver letter, 42 stones", "", None, "  two\n\nlines ", "word%%% stone### 1999", "\x00 é"]
    rows = toxicity.restore_texts(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r.restored for r in rows] == texts


def test_reading_is_the_best_path_of_the_lattice(model):
    """Against all combinations of what each character may stand for."""
    restorer = toxicity.Restorer(model)

    def cost(typed, choice):
        state, total = 0, 0.0
        for letter, price in [*choice, (" ", 0.0)]:
            total -= price
            if letter and not (letter == " " and state & 63 == 0):
                gram = state << 6 | int(restorer.characters.symbol[ord(letter)])
                state, total = gram & 4095, total + restorer.chances[gram]
        return total

    for typed in ("z0rg1e", "r.i.v", "ss1lver", "l 3 t", "b!1"):
        options = [restorer.choices(own, before) for before, own in zip(["", *typed], typed, strict=False)]
        best = max(product(*options), key=lambda choice: cost(typed, choice))
        assert restorer.read(typed).split() == "".join(letter for letter, _ in best).split()


def test_unseen_texts_are_told_apart(spark):
    """Learned from plainly spelled texts; the scored ones disguise the words."""
    examples = spark.createDataFrame(_texts(2, 400, False), "doc_id long, text string, toxic int")
    docs = spark.createDataFrame(_texts(3, 200, True), "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.unionByName(examples), examples).where("doc_id < 200").limit(200).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in found]) >= 0.97


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(None, "x"), ("", "x"), ("...", "x"), ("zorgle " * 30000, "x"), ("a" * 50000, "x")], "text string, restored string")
    none = spark.createDataFrame([], "text string, toxic int")
    found = toxicity.score_toxicity(docs, none).collect()
    assert len(found) == 5 and all(0 <= r.toxicity < 0.5 and r.restored == "x" for r in found)
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_lexicon_prefers_what_explains_open_texts():
    toxic = pd.DataFrame([(t, g) for t in range(9) for g in ((1, 2) if t < 6 else (3,))], columns=["text", "gram"])
    counts = pd.DataFrame({"gram": [1, 2, 3], "toxic": [6, 6, 3], "clean": [0, 1, 0]})
    lexicon = toxicity.choose_lexicon(toxic, counts)
    assert lexicon["gram"].tolist() == [1, 3] and (lexicon["chance"] > 0.8).all()
