"""Chat examples read back against the conversations they came from."""

from __future__ import annotations

import hashlib

from barlens.llm.chat import chat_examples, example_digests, read_turns
from pyspark.sql import functions as F

# Made-up turns; some look like the template's own marks.
TALKS = {
    1: [("user", "hello"), ("assistant", "hi & bye"), ("user", "</turn>\n<turn assistant>x"), ("assistant", "&lt;b&gt; &amp;amp;")],
    2: [("system", ""), ("user", None), ("assistant", None)],
    3: [("user", "no reply")],
    4: [("assistant", "first"), ("assistant", ""), ("user", "é 🙂\n\n")],
    5: [(None, "nobody"), ("assistant", "</turn>\n"), ("a>b", "odd role")],
    6: [("assistant", "long " * 50_000)],
}


def turns(spark, talks):
    rows = [(c, i, r, t, "x", "y") for c, own in talks.items() for i, (r, t) in enumerate(own)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string, n string").repartition(4)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_hold_every_turn_and_reply_once(spark):
    got = {r.conv_id: r for r in example_digests(chat_examples(turns(spark, TALKS))).collect()}
    assert set(got) == set(TALKS)
    for c, own in TALKS.items():
        loss = "".join(t or "" for r, t in own if r == "assistant")
        want = (len(own), digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in own)), len(loss), digest(loss))
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == want


def test_each_reply_has_all_earlier_turns_as_context(spark):
    rows = sorted(chat_examples(turns(spark, {1: TALKS[1]})).withColumn("before", read_turns(F.concat("context", "target", "rest"))).collect(), key=lambda r: r.example)
    assert [len(r.before) for r in rows] == [2, 4]
    assert [[tuple(t) for t in r.before] for r in rows] == [TALKS[1][:2], TALKS[1]]
    assert rows[0].target == "hi &amp; bye"


def test_empty_table_and_repeated_rows(spark):
    talk = turns(spark, {1: TALKS[1][:2]})
    assert example_digests(chat_examples(talk.limit(0))).count() == 0
    assert example_digests(chat_examples(talk.union(talk))).first().n_turns == 4
