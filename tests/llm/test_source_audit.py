"""Source divergence against SQL and a plain count."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from compare import assert_same_rows
from made_up import SCHEMA, frame

from barlens.llm.source_audit import SOURCE_DIVERGENCE_SQL, document_source_divergence, equal_terms, source_divergence


def test_documents_tables_match_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(document_source_divergence(spark, data_dir), SOURCE_DIVERGENCE_SQL, data_dir) > 1000


def test_equal_terms_share_a_number_whatever_their_length():
    words = ["a" * n for n in (1, 7, 8, 9, 16, 17, 63, 64, 65, 66, 200)] + ["a" * 64 + "b", "ab", "b"]
    data = np.frombuffer(" ".join(words * 3).encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.concatenate(([0], ends[:-1] + 1))
    number = equal_terms(data, starts, ends).tolist()
    assert len(set(number)) == len(words) and number[:len(words)] * 3 == number


def plain(rows, min_docs, top):
    """The same report from plain dictionaries; ``rows`` are (lang, source, text)."""
    rows = [tuple(x or "" for x in r) for r in rows]
    terms = [(lang, source, [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)])
             for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        held = Counter(t for x, _, words in terms if x == lang for t in set(words))
        kept = [t for t, n in held.items() if n >= min_docs]
        sources = sorted({s for x, s, _ in rows if x == lang}, key=str.encode)
        counts = {s: Counter(t for x, y, words in terms if (x, y) == (lang, s) for t in words) for s in sources}
        every = sum(counts.values(), Counter())

        def p(c, t):
            return 1 + 10 ** 9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))

        def far(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(far(p(counts[s], t), p(counts[o], t)) for t in kept), o) for o in sources if o != s]
            marks = [(-far(p(counts[s], t), p(every, t)), t) for t in kept if counts[s][t] and p(counts[s], t) > p(every, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def test_odd_rows_match_a_plain_count(spark):
    long = "Ab" * 500
    rows = [("en", "a", "One two TWO, two-three"), ("en", "b", f"two {long} {long.lower()} x9y"), ("en", None, f"{long} Éa éa"), ("en", "c", None), ("en", "c", ""),
            (None, "a", "one"), ("de", "a", "Über über ä"), ("de", "b", "123 ..."), ("de", "b", "über\x00ä"), ("en", "a", "One two TWO, two-three")]
    docs = spark.createDataFrame([(i, t, lang, s, 1, "x", "y", "z", "0") for i, (lang, s, t) in enumerate(rows)], SCHEMA)
    for min_docs in (1, 2, 9):
        got = sorted(tuple(r) for r in source_divergence(docs.repartition(3), min_docs, top=3).collect())
        assert got == plain(rows, min_docs, 3)


def test_empty_table(spark):
    assert source_divergence(frame(spark, []).limit(0)).count() == 0
