"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

from collections import Counter

from made_up import SCHEMA

import corpus_pipeline as CP


def rows_of(texts, lang="en", source="web"):
    return [(i, t, lang, source, len(t), "x", "y", "z", "0") for i, t in texts]


def test_mix_moves_the_shares_of_sources_and_keeps_every_document(spark):
    docs = [r for k, source in enumerate("abc") for r in rows_of([(1000 * k + i, "some words of text") for i in range(300)], source=source)]
    got = CP.mix_by_source(spark, spark.createDataFrame(docs, SCHEMA), "").select("doc_id", "source").collect()
    assert {r.doc_id for r in got} == {r[0] for r in docs}
    taken = Counter(r.source for r in got)
    assert taken["b"] == 300 and abs(taken["a"] - 600) <= 6 and abs(taken["c"] - 450) <= 6


def test_texts_in_a_language_not_learnt_are_dropped(spark):
    english = ["plain words of a text", "more words in this text", "the text has a few plain words"]
    docs = rows_of(enumerate(english)) + rows_of([(10, "otras palabras de este texto")], lang="es")
    unknown = rows_of([(20, "совсем другие слова " * 30), (21, "совсем другие слова " * 30 + "text")], lang=None)
    got = CP.keep_known_languages(spark, spark.createDataFrame(docs + unknown, SCHEMA), "").collect()
    assert {r.doc_id: r.lang for r in got} == {0: "en", 1: "en", 2: "en", 10: "es"}


def test_cutting_passages_keeps_other_columns_and_moves_texts_no_more_than_needed(spark, capsys):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = rows_of([(1, f"first {passage}"), (3, "")], lang="en") + rows_of([(2, f"second {passage} end"), (4, passage)], lang="de", source="b")
    got = CP.cut_repeated_passages(spark, spark.createDataFrame(docs, SCHEMA), "")
    got.explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Aggregate" not in plan
    assert {r.doc_id: (r.text, r.lang, r.source, r.n_chars) for r in got.collect()} == {
        1: (f"first {passage}", "en", "web", len(passage) + 6), 2: ("second end", "de", "b", 10), 3: ("", "en", "web", 0)}
