"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest
from made_up import documents, frame

from barlens.llm import near_duplicates as ND
from barlens.llm.near_duplicates import connected_components, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, width: int) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width: int, percent: int) -> dict:
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


@pytest.mark.parametrize("width, percent, limit", [(3, 85, 50), (5, 80, 50), (3, 85, 3)])
def test_groups_equal_all_pairs(spark, width, percent, limit):
    rows = documents(n=90)
    got = near_duplicates(frame(spark, rows), width, percent, node_limit=limit).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, width, percent)


def test_many_copies_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"a{i}" for i in range(60))
    rows = [(i, text + f" b{i % 40}") for i in range(1, 400)]
    got = near_duplicates(frame(spark, rows, repeat=[rows[4], (None, text), (None, None)])).collect()
    assert len(got) == 402
    assert {r.component_id for r in got if r.doc_id} == {1}
    assert [r.kept for r in got if r.doc_id is None] == [True, True]


def test_pairs_meet_although_all_their_nodes_branch(spark):
    rows = []
    for i in range(0, 1000, 2):
        words = [f"p{i}x{k}" for k in range(110)]
        rows += [(i, " ".join(words[:100])), (i + 1, " ".join(words[10:]))]
    got = near_duplicates(frame(spark, rows), node_limit=1).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_no_task_compares_a_whole_large_node(spark, monkeypatch):
    compare = ND._apart_task

    def bounded(percent):
        task = compare(percent)

        def run(table):
            assert table.num_rows <= 120, f"{table.num_rows} documents in one task"
            return task(table)
        return run

    monkeypatch.setattr(ND, "_apart_task", bounded)
    passage = " ".join(f"a{k}" for k in range(70))
    rows = [(i, passage + "".join(f" b{i // 2 if i < 40 else i}x{k}" for k in range(12)) + " end" * (i % 2)) for i in range(600)]
    got = near_duplicates(frame(spark, rows), node_limit=3).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 if i < 40 else i for i in range(600)}


def test_empty_table(spark):
    assert near_duplicates(frame(spark, []).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.doc_id: r.component_id for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
