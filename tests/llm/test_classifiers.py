"""Language identification and toxicity scores on held-out texts."""

from __future__ import annotations

import random

import numpy as np
from made_up import frame

from barlens.llm.language_id import UNKNOWN, build_filters, grams, identify_languages, train_language_filters
from barlens.llm.toxicity import score_toxicity, train_toxicity
from barlens.llm.words import text_buffers

LETTERS = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "éüßmnopq"}


def made_up_text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randrange(2, 8))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, lang, rng.choice([3, 20, 200])), lang) for i, lang in enumerate(list(LETTERS) * 150)]
    known = spark.createDataFrame(rows[:300] + [(900, None, "aa"), (901, "abc", None)], "doc_id long, text string, lang string")
    model = train_language_filters(known)
    assert model.languages == sorted(LETTERS)
    held = [(i, t) for i, t, _ in rows[300:]]
    got = {r.doc_id: r for r in identify_languages(frame(spark, held), model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows[300:]]
    assert len(got) == 150 and np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_rare_language_keeps_its_grams(spark):
    rng = random.Random(2)
    rows = [(made_up_text(rng, "aa", 300), "aa") for _ in range(200)] + [(made_up_text(rng, "bb", 100), "bb") for _ in range(5)]
    model = train_language_filters(spark.createDataFrame(rows, "text string, lang string"), max_grams=2000)
    held = [(i, made_up_text(rng, "bb" if i % 2 else "aa", 40)) for i in range(60)]
    got = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, held), model).collect()}
    assert all(got[i] == ("bb" if i % 2 else "aa") for i, _ in held)


def test_texts_without_letters_have_no_language(spark):
    model = train_language_filters(spark.createDataFrame([("plain words here", "en"), ("otras palabras", "es")], "text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 + 34 = 46 !!"), (4, "٣٤ 🙂"), (5, "a"), (6, "words " * 50_000), (7, " 1 é")]
    got = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, rows, repeat=[(1, None)]), model).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [UNKNOWN] * 4
    assert got[6] == "en" and UNKNOWN not in (got[5], got[7])
    assert identify_languages(frame(spark, []).limit(0), model).count() == 0
    blank = train_language_filters(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(frame(spark, rows), blank).collect()} == {UNKNOWN}


def test_long_texts_of_signs_alone_have_no_language(spark):
    model = train_language_filters(spark.createDataFrame([("plain words here", "en"), ("otras palabras", "es")], "text string, lang string"))
    rows = [(1, "🙂🙂🙂"), (2, "————"), (3, "— 12 — " * 50), (4, "🙂🙂🙂 é"), (5, "——— Plain words"), (6, "слова " * 20)]
    got = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, rows), model).collect()}
    assert [got[i] == UNKNOWN for i in range(1, 7)] == [True] * 3 + [False] * 3


def test_filters_hold_every_marked_gram():
    import pandas as pd
    import pyarrow as pa
    keys, first = grams(*text_buffers(pa.array(["some words", None, "and more"])))
    assert first[1] == first[2] and first[-1] == len(keys)
    table = pd.DataFrame({"gram": keys.astype(np.int64), "lang": ["en"] * len(keys), "n": 1})
    model = build_filters(table, {"en": len(keys)}, 0.5)
    assert 0 <= model.false_rate[0] < 0.05


def test_more_languages_than_a_word_has_bits(spark):
    rng = random.Random(6)
    letters = {f"l{i:03}": [chr(0x4E00 + 40 * i + k) for k in range(40)] for i in range(100)}
    text = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(80))
    model = train_language_filters(spark.createDataFrame([(text(lang), lang) for lang in letters for _ in range(12)], "text string, lang string"))
    held = [(i, text(lang)) for i, lang in enumerate(letters)]
    got = {r.doc_id: r.lang_pred for r in identify_languages(frame(spark, held), model).collect()}
    assert sum(got[i] == lang for i, lang in enumerate(letters)) >= 97


def toxic_rows(n: int, seed: int):
    """Made-up texts that are toxic only where a group's word meets the insult meant for it.

    Each of the four words is in as many toxic as clean texts among those with a group and an insult, so no
    weights for single words can tell them apart.
    """
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randrange(5, 40))]
        group, insult = rng.randrange(4), rng.randrange(4)
        words += [["grouppy"], ["tribely"], [], []][group] + [["insulty"], ["scornly"], [], []][insult]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(group == insult < 2)))
    return rows


def test_pairs_of_terms_decide_toxicity(spark):
    model = train_toxicity(spark.createDataFrame(toxic_rows(2000, 1), "doc_id long, text string, toxic int"))
    held = toxic_rows(600, 2)
    got = {r.doc_id: r.score for r in score_toxicity(frame(spark, [r[:2] for r in held]), model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(toxic) for i, _, toxic in held]) > 0.97
    mixed = [(800, "wab grouppy wcd scornly"), (801, "wab tribely wcd insulty"), (802, "wab grouppy wcd insulty"), (803, "wab tribely wcd scornly")]
    got = {r.doc_id: r.score >= 0.5 for r in score_toxicity(frame(spark, mixed), model).collect()}
    assert [got[i] for i, _ in mixed] == [False, False, True, True]


def test_toxicity_of_odd_rows(spark):
    none = train_toxicity(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, toxic int"))
    one = train_toxicity(spark.createDataFrame([(1, None, 0), (2, "b", 0)], "doc_id long, text string, toxic int"))
    for model in (none, one):
        rows = score_toxicity(frame(spark, [(1, None), (2, ""), (3, "x " * 90_000)], repeat=[(1, None)]), model).collect()
        assert len(rows) == 4 and all(0 <= r.score < 0.7 for r in rows)
        assert score_toxicity(frame(spark, []).limit(0), model).count() == 0
