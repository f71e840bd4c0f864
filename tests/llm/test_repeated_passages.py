"""Removal of repeated passages against a plain pass over all windows."""

from __future__ import annotations

import hashlib
import re

import pytest
from made_up import documents, frame

from barlens.llm.repeated_passages import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window: int) -> dict:
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        drop = [False] * len(words)
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if key in seen:
                drop[s:s + window] = [True] * window
            seen.add(key)
        out[i] = (len(words), [w for w, d in zip(words, drop) if not d])
    return out


@pytest.mark.parametrize("window", [1, 3, 20, 50])
def test_kept_words_equal_a_plain_pass(spark, window):
    rows = documents(seed=window, n=80)
    want = {i: (n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()) for i, (n, kept) in brute_force(rows, window).items()}
    got = remove_repeats(frame(spark, rows), window, digest_only=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_text_is_left_as_it_was_around_a_removed_passage(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(1, f"first  line\n{passage}"), (2, f"second\trow\n\n{passage}\nand  the end"), (3, passage), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in remove_repeats(frame(spark, rows), window=10).collect()}
    assert got == {1: rows[0][1], 2: "second\trow\n\nand  the end", 3: "", 4: None, 5: ""}


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (2, "x a b c d y")]
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeats(frame(spark, rows, repeat=rows), window=4).collect())
    assert got == [(1, 0), (1, 0), (2, 4), (2, 4)]
    assert remove_repeats(frame(spark, []).limit(0)).count() == 0
