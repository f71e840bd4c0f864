"""Lexical search against SQL and plain scoring."""

from __future__ import annotations

import numpy as np
import pytest
from compare import assert_same_rows, duckdb_frame
from made_up import documents, frame

from barlens.llm import lexical_search
from barlens.llm.lexical_search import BENCHMARK_MATCHES_SQL, BestMatches, benchmark_matches, lexical_matches


def test_benchmark_matches_equal_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(benchmark_matches(spark, data_dir), BENCHMARK_MATCHES_SQL, data_dir) > 100


@pytest.mark.parametrize("most_items", [1024, 3])
def test_odd_rows_ties_and_small_blocks_equal_sql(spark, tmp_path, monkeypatch, most_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", most_items)
    rows = documents(n=90)
    asked = [(i, t) for i, t in rows[:12]] + [(5, "W1 w2, w3!"), (50, "nowhere"), (51, None), (52, ""), (53, "ONE Two é"), (53, "ONE Two é"), (54, "w1 " * 40)]
    docs = frame(spark, rows, repeat=[(i + 1000, t) for i, t in rows[::4]])
    items = spark.createDataFrame([(i, t, "x") for i, t in asked], "item_id long, text string, doc_id string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {tuple(r) for r in lexical_matches(docs, items).collect()}
    sql = BENCHMARK_MATCHES_SQL.replace("FROM documents", f"FROM '{tmp_path}/documents.parquet/*.parquet'").replace("FROM benchmark", f"FROM '{tmp_path}/benchmark.parquet/*.parquet'")
    want = {tuple(map(int, r)) for r in duckdb_frame(sql, "")[["item_id", "rank", "doc_id", "score"]].itertuples(index=False)}
    assert got == want and {r[0] for r in got} > {5, 53, 54} and not {50, 51, 52} & {r[0] for r in got}


def test_tree_search_skips_batches_and_loses_nothing():
    rng = np.random.default_rng(4)
    topic = lambda n: np.where(rng.random((n, 200)) < 0.2, rng.integers(1, 50, (n, 200)), 0) * (np.arange(200) // 20 == rng.integers(0, 10, n)[:, None])
    items, docs = topic(70).astype(float), topic(4000).astype(float)
    best, scored = BestMatches(items, 5), []
    keep = best._keep
    best._keep = lambda item, scores, ids: (scored.append(len(ids)), keep(item, scores, ids))
    for lo in range(0, 4000, 1000):
        row, term = np.nonzero(docs[lo:lo + 1000])
        some, first = np.unique(row, return_index=True)
        best.search(some + lo, np.append(first, len(row)), term, docs[row + lo, term])
    every = (items @ docs.T).astype(int)
    for item, (score, doc) in enumerate(best.found):
        want = [d for d in np.lexsort((np.arange(4000), -every[item]))[:5] if every[item, d] > 0]
        assert doc.tolist() == want and score.tolist() == every[item, want].tolist()
    assert sum(scored) < 0.3 * 70 * 4000


def test_empty_tables(spark):
    docs, items = frame(spark, [(1, "a b")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_matches(docs.limit(0), items).count() == 0
    assert lexical_matches(docs, items.limit(0)).count() == 0
