"""Document fingerprints as a hash of passages that can be added and removed."""

from __future__ import annotations

import hashlib

from made_up import documents, frame
from pyspark.sql import functions as F

from barlens.llm.fingerprints import add_fingerprints, likeness, remove_fingerprint, successors, with_edited_copies, with_fingerprint


def prints(spark, texts):
    rows = with_fingerprint(frame(spark, list(enumerate(texts)))).select("doc_id", "fingerprint").collect()
    return [list(r.fingerprint) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_order_does_not_matter_but_number_does(spark):
    a, b, c, none, empty, blank = prints(spark, ["One.\nTwo.\nThree.\n", "Three.\nOne.\nTwo.\n", "One.\nTwo.\nThree.\nThree.\n", None, "", " "])
    assert a == b != c and none == empty != blank


def test_passages_are_added_and_removed(spark):
    first, second = "One line.\nTwo lines.\n" * 3, "Another.\nOne line.\n"
    whole, a, b = prints(spark, [first + second, first, second])
    row = spark.createDataFrame([(whole, a, b)], "w array<long>, a array<long>, b array<long>").select(
        add_fingerprints(F.col("a"), F.col("b")).alias("sum"), remove_fingerprint(F.col("w"), F.col("b")).alias("rest")).first()
    assert list(row["sum"]) == whole and list(row["rest"]) == a


def test_likeness_follows_the_shared_passages(spark):
    lines = [f"Line {i} of many." for i in range(200)]
    texts = ["\n".join(lines), "\n".join(lines[:100] + [f"Other {i}." for i in range(100)]), "\n".join(f"New {i}." for i in range(200)), "", None]
    p = prints(spark, texts)
    rows = spark.createDataFrame([(i, p[0], p[i]) for i in range(4)] + [(4, p[3], p[4])], "i int, a array<long>, b array<long>")
    near = {r.i: r.n for r in rows.select("i", likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert near[0] == near[4] == 1 and 0.3 < near[1] < 0.7 and near[2] < 0.3 and near[3] == 0


def test_successors_go_round(spark):
    rows = documents()
    got = {r.doc_id: r.next_id for r in successors(frame(spark, rows, repeat=[rows[0], (None, "x")])).collect()}
    ids = sorted((i for i, _ in rows), reverse=True)
    assert got == dict(zip(ids, ids[1:] + ids[:1]))


def test_edited_copies_end_with_the_next_text(spark):
    rows = sorted(documents() + [(200, "añ🙂b"), (201, "🙂🙂🙂🙂🙂🙂🙂")], reverse=True)
    got = {r.doc_id: r for r in with_edited_copies(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (after or "")[:half]
        assert got[i].n_chars == len(text)
        assert hashlib.sha256(got[i].edited.encode()).digest() == hashlib.sha256(edited.encode()).digest()


def test_repeated_and_empty_input(spark):
    got = with_edited_copies(frame(spark, [(1, "abcd"), (2, "xy")], repeat=[(1, "abcd"), (2, "xy")])).select("doc_id", "edited").collect()
    assert sorted(map(tuple, got)) == [(1, "abxy"), (1, "abxy"), (2, "xa"), (2, "xa")]
    assert with_edited_copies(frame(spark, []).limit(0)).count() == 0
