import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from targetflow.llm import boosting, language, quality_rules

from .texts import ODD, documents, words

SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["sch", "ung", "ein", "keit"], "cc": ["eau", "qué", "ment", "oi"]}


def invented(rng, lang, n):
    """Made-up words from the syllables of an invented language."""
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_held_out(spark):
    rng = random.Random(0)
    rows = [(i, invented(rng, lang, 12), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=400))]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string")
    model = language.train(table.filter("doc_id % 4 <> 2"))
    assert [m.languages for m in model] == [["aa", "bb", "cc"]]
    found = {r.doc_id: r for r in language.predict_language(table, model).collect()}
    held_out = [(found[i].lang_pred, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    odd = {r.doc_id: r for r in language.predict_language(documents(spark, ODD), model).collect()}
    no_letters = {i for i, t in enumerate(ODD) if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == no_letters
    assert all(0 <= r.score <= 1 for r in [*odd.values(), *found.values()])


def test_hundreds_of_languages_are_scored_in_blocks(spark, monkeypatch):
    """Every one of 300 made-up languages has words of its own; blocks of any size give the same result."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"l{i:03}" for i in range(300)]
    own = {name: ["".join(rng.choices(letters, k=7)) for _ in range(3)] for name in names}
    table = spark.createDataFrame([(i, " ".join(own[n] * 3), n) for i, n in enumerate(names)] + [(999, "..", "l001"), (998, None, "l001")],
                                  "doc_id long, text string, lang string")
    results = []
    for size in (language.BLOCK_LANGUAGES, 1000):
        monkeypatch.setattr(language, "BLOCK_LANGUAGES", size)
        results.append({r.doc_id: (r.lang_pred, round(r.score, 6)) for r in language.predict_language(table, language.train(table)).collect()})
    assert results[0] == results[1] and results[0].pop(999) == results[0].pop(998) == ("und", 0.0)
    assert [results[0][i][0] for i in range(300)] == names


def test_language_without_training_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(empty)
    assert [r.lang_pred for r in language.predict_language(documents(spark, ["word"]), model).collect()] == ["und"]
    assert language.predict_language(empty, model).count() == 0


def test_prediction_does_not_depend_on_neighbours(spark):
    rng = random.Random(4)
    texts = [invented(rng, lang, 3) for lang in SYLLABLES for _ in range(20)]
    rows = [(i, t, str(i // 20)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table)
    together = {r.doc_id: round(r.score, 9) for r in language.predict_language(table.coalesce(1), model).collect()}
    alone = {r.doc_id: round(r.score, 9) for r in language.predict_language(table.repartition(60), model).collect()}
    assert together == alone


def plain_counts(text):
    text = text or ""
    found = text.encode().split()
    runs = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    uses = Counter(runs)
    lines = [line for line in text.split("\n") if line.encode().split()]
    repeated = {i + k for i, r in enumerate(runs) if uses[r] > 1 for k in range(5)}
    return (len(found), sum(len(w.decode()) for w in found), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_equal_plain_python():
    rng = random.Random(8)
    texts = ODD + [rng.choice([" ", "\n", " \n"]).join(words(rng, rng.randrange(80), 6)) for _ in range(200)]
    for text in texts:
        assert tuple(quality_rules.statistics(text, frozenset())[0]) == plain_counts(text)


def test_listed_words_in_capitals():
    # Made-up harmful words.
    listed = frozenset(w.encode() for w in ("grobián", "грубиян", "αγροίκος"))
    for word in ("GROBIÁN", "ГРУБИЯН", "ΑΓΡΟΊΚΟΣ", "Грубиян"):
        assert quality_rules.statistics(f"SO EIN {word}, JA", listed)[1][-1] == 1


def test_rules_learn_from_labels(spark):
    rng = random.Random(9)
    good = [" ".join(words(rng, 60)) for _ in range(150)]
    loud = [" ".join(f"{w}###" for w in words(rng, 60)) for _ in range(60)]
    # "grobian" stands for a harmful word; it is made up for this test.
    harmful = [f"{t} Grobian, {t}x" for t in (" ".join(words(rng, 30)) for _ in range(60))]
    docs = documents(spark, good + loud + harmful + ODD)
    rows = [(i, int(not 150 <= i < 210), int(210 <= i < 270)) for i in range(0, 270, 2)] + [(None, 1, 0), (1, None, 0)]
    model = quality_rules.train_quality(docs, spark.createDataFrame(rows, "doc_id long, quality int, toxic int"))
    assert model.listed == {b"grobian"}
    kept = {r.doc_id: r.verdict.kept for r in quality_rules.judge(docs, model).collect()}
    assert sum(kept[i] for i in range(150)) >= 147
    assert not any(kept[i] for i in range(150, 270 + len(ODD)))


def test_rules_without_labels_accept_all_but_the_base_failures(spark):
    docs = documents(spark, ["one two three", " ".join(f"w{i}" for i in range(20)), "a b c d e " * 9, None])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge(docs, quality_rules.train_quality(docs, labels))
    assert judged.orderBy("doc_id").select("verdict.kept").collect() == [(False,), (True,), (False,), (False,)]
    assert judged.filter(F.lit(False)).count() == 0


def test_constrained_features_never_raise_the_score():
    rng = np.random.default_rng(3)
    x = rng.random((2000, 3))
    y = ((x[:, 0] + np.sin(9 * x[:, 1]) + rng.normal(0, 0.3, 2000)) > 0.8).astype(float)
    trees = boosting.train(x, y, np.array([1, -1, 0]))
    steps = np.linspace(0, 1, 50)
    for row in x[:50]:
        for feature, sign in ((0, 1), (1, -1)):
            line = np.tile(row, (50, 1))
            line[:, feature] = steps
            assert (sign * np.diff(trees.log_odds(line)) >= -1e-9).all()
    free = boosting.train(x, y, np.zeros(3))
    assert ((free.log_odds(x) > 0) == y).mean() > 0.85
