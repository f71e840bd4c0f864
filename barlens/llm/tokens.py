"""Fast exact tokenization of Arrow text batches with a byte-level BPE tokenizer.

A blank that a sign follows always begins a new pre-token, and so do a punctuation mark after a
letter and a single line end between signs.  Texts are cut there, each distinct piece is tokenized
once per batch, and the ids are put together again.  A text with one of the tokenizer's control strings
is tokenized whole, and the string gives its own id.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barlens.functions.shipping import ship_by_value
from barlens.llm.words import chunks, text_buffers


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content: ``path``, or ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _safe_next() -> np.ndarray:
    """Bytes that surely begin a sign other than white space: printable ASCII and the first bytes of common letters."""
    safe = np.zeros(256, bool)
    safe[33:127] = safe[0xC3:0xE0] = True
    return safe


class TextEncoder:
    """Encodes batches of texts; ``content`` is the tokenizer's JSON."""

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.control = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)
        self.safe = _safe_next()
        self.letter, self.mark, self.sign = np.zeros((3, 256), bool)
        self.letter[65:91] = self.letter[97:123] = True
        self.mark[list(b".,;:!?")] = True
        self.sign[33:127] = True

    def _pieces(self, data: np.ndarray, offsets: np.ndarray, control: list[str]) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & self.safe[data[1:]]
        letter = self.letter[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:-1] |= letter[:-1] & self.mark[data[1:]]
        line = np.flatnonzero((data[1:-1] == 10) & self.sign[data[:-2]] & self.safe[data[2:]]) + 1
        cut[line] = cut[line + 1] = True
        full = offsets[1:] > offsets[:-1]
        cut[offsets[1:][full] - 1] = False
        for m in re.finditer("|".join(map(re.escape, control)).encode(), data.tobytes()) if control else ():
            text = np.searchsorted(offsets, m.start(), "right") - 1
            cut[offsets[text] + 1:offsets[text + 1]] = False
        cut[offsets[:-1][full]] = True
        return np.flatnonzero(cut[:-1])

    def _distinct(self, pieces: pa.Array, control: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all distinct pieces in a row, and where each piece's begin."""
        sizes = np.diff(np.frombuffer(pieces.buffers()[1], np.int32)[:len(pieces) + 1])
        firsts = np.frombuffer(pieces.buffers()[2], np.uint8)[np.frombuffer(pieces.buffers()[1], np.int32)[:len(pieces)]]
        seconds = np.frombuffer(pieces.buffers()[2], np.uint8)[np.minimum(np.frombuffer(pieces.buffers()[1], np.int32)[:len(pieces)] + 1, max(int(sizes.sum()) - 1, 0))]
        chained = (firsts == 32) & (sizes > 1) & self.safe[seconds]
        for t in control:
            chained &= ~pc.match_substring(pieces, t).to_numpy(zero_copy_only=False)
        counts, parts = np.zeros(len(pieces), np.int64), []
        order = np.concatenate((np.flatnonzero(chained), np.flatnonzero(~chained)))
        joined = np.flatnonzero(chained)
        for lo in range(0, len(joined), 50_000):
            some = joined[lo:lo + 50_000]
            ends = np.concatenate(([0], np.cumsum(sizes[some])))
            data = pieces.take(pa.array(some)).buffers()[2].to_pybytes()
            cuts = [*ends[:-1:500].tolist(), int(ends[-1])]
            coded = self.tokenizer.encode_batch_fast([data[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in coded])
            counts[some] = np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), ends[1:]) + 1, prepend=0)
            parts.append(ids)
        alone = np.flatnonzero(~chained)
        for lo in range(0, len(alone), 10_000):
            some = alone[lo:lo + 10_000]
            for i, e in zip(some, self.tokenizer.encode_batch_fast(pieces.take(pa.array(some)).to_pylist(), add_special_tokens=False)):
                counts[i] = len(e.ids)
                parts.append(np.array(e.ids, np.uint32))
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32), np.stack((starts, counts))

    def encode(self, texts: pa.Array, end_id: int | None, at_once: int = 48_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Ranges of texts with their ids in a row and the offsets of each text; ``end_id`` closes every text.

        About ``at_once`` bytes of text are cut into pieces together; working memory is a multiple of them.
        """
        data, offsets = text_buffers(texts)
        for a, b in chunks(offsets, at_once):
            block, local = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            whole = block.tobytes()
            control = [t for t in self.control if t.encode() in whole]
            begins = self._pieces(block, local, control)
            bounds = np.concatenate((begins, [len(block)])).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(whole)])
            coded = pieces.dictionary_encode()
            ids, (starts, counts) = self._distinct(coded.dictionary, control)
            code = coded.indices.to_numpy()
            first = np.searchsorted(begins, local)
            for lo, hi in chunks(local):
                at = code[first[lo]:first[hi]]
                n = counts[at]
                before = np.concatenate(([0], np.cumsum(n)))
                flat = ids[np.repeat(starts[at] - before[:-1], n) + np.arange(before[-1])]
                ends = before[first[lo:hi + 1] - first[lo]]
                if end_id is not None:
                    flat = np.insert(flat, ends[1:], np.uint32(end_id))
                    ends = ends + np.arange(hi - lo + 1)
                yield a + lo, a + hi, flat, ends


ship_by_value(__name__)
