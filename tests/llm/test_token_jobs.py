"""Tokens, packing and token files against the tokenizer itself."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from made_up import documents, frame
from tokenizers import Tokenizer

from barlens.llm.packing import OpenSequences, pack_documents
from barlens.llm.token_coder import decode_ids, encode_ids
from barlens.llm.token_files import read_token_files, write_token_files
from barlens.llm.tokens import TextEncoder, tokenizer_json

TRICKY = ["it's  a test.\n\nNew line;x\n y", "a b c d", " lead", "trail ", "  ", "\n\n\n", "don't!?...ok", "x\r\ny\tz  w", "日本語 текст ñandú ×2 ÷3", "é.é,è", "<|endoftext|> </s>", " one <|endoftext|>", "a  <|endoftext|>, b. c  <|endoftext|><|endoftext|>", "<|endoftext|>", "no <|endoftext |>", "a1b2 3,4.5",
          "́ x ́y", "🙂 🙂🙂.", "ends.\n", ".\n.", "'s 's's"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def sources():
    return documents() + [(200 + i, t) for i, t in enumerate(TRICKY)]


def all_ids(tokenizer, rows):
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for i, t in rows}


def test_packed_pieces_hold_all_ids_without_gaps(spark, tokenizer):
    rows = sources()
    got = pack_documents(frame(spark, rows)).collect()
    pieces, places = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.length * 4 == len(r.ids) and r.start * 4 == len(pieces.get(r.doc_id, b""))
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == all_ids(tokenizer, rows)
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    for i, ids in pieces.items():
        assert sum(r.doc_id == i for r in got) == -(-len(ids) // 4096)


def test_best_fit_takes_the_fullest_sequence_and_closes_the_fullest():
    bins = OpenSequences(10, most=2)
    assert [bins.place(n) for n in (6, 7, 3, 4, 8, 1, 9)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (2, 8), (3, 0)]
    assert [bins.place(n) for n in (5, 4)] == [(4, 0), (4, 5)]


def test_token_files_return_every_document(spark, tokenizer):
    rows = sources()
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    write_token_files(frame(spark, rows), path, block_ids=3000)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    want, start = all_ids(tokenizer, rows), 0
    assert len(got) == len(want)
    for r in got:
        assert (r.start, bytes(r.ids)) == (start, want[r.doc_id])
        start += len(r.ids) // 4


def test_empty_table_and_repeated_rows(spark, tokenizer):
    empty = frame(spark, []).limit(0)
    path = tempfile.mkdtemp(prefix="tokens-")
    write_token_files(empty, path + "/none")
    assert read_token_files(spark, path + "/none").count() == 0
    assert pack_documents(empty).count() == 0
    write_token_files(frame(spark, [(1, "a b")], repeat=[(1, "a b"), (None, None)]), path + "/some")
    assert sorted(len(r.ids) for r in read_token_files(spark, path + "/some").collect()) == [4, 12, 12]


@pytest.mark.parametrize("n", [0, 1, 2, 255, 5000, 300_000])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50_000, n), np.minimum(rng.zipf(1.3, n), 49_999), np.zeros(n, int), np.tile(np.arange(100), n // 100 + 1)[:n]):
        coded = encode_ids(ids.astype(np.uint32), 50_000)
        assert zlib.crc32(decode_ids(coded, n, 50_000).tobytes()) == zlib.crc32(ids.astype("<u4").tobytes())


def test_repeating_ids_take_little_room():
    ids = np.tile(np.arange(1000, dtype=np.uint32), 1000)
    assert len(encode_ids(ids, 50_000)) < len(ids) * 0.5


def test_texts_encoded_in_small_parts_give_the_same_ids(tokenizer):
    encoder = TextEncoder(tokenizer_json())
    texts = pa.array([f"Line {i}, with a few words.\nAnd é more" for i in range(40)] + ["", None])
    whole, parts = ([ids for _, _, ids, _ in encoder.encode(texts, 2, size)] for size in (48_000_000, 100))
    assert len(parts) > len(whole) and np.array_equal(np.concatenate(whole), np.concatenate(parts))
