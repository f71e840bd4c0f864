"""Adaptive context-mixing range coder for token ids.

A block is cut into lanes that are coded side by side with one model, so each step handles an id
of every lane with array operations.  The model predicts the next id from the last two ids
(order 2) and from the last id (order 1), and otherwise ranks all ids by how often they occurred
(order 0).  How the range is shared among the three follows from how well each did before, given
how sure the predictions are.  The model learns from each step once all lanes have coded it, and
starts anew in every block.
"""

from __future__ import annotations

import numpy as np

from barlens.functions.shipping import ship_by_value

LANES = 4096
LEAST_STEPS = 256
CHOICE_BITS, ID_BITS, CONTEXT_BITS = 10, 19, 18
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


class Model:
    """Predictions for all lanes, and what they learn; encoder and decoder drive it alike.

    A prediction table holds, per context, the id expected next and how sure it is (0 to 3) in its last two bits.
    """

    def __init__(self, vocabulary: int, lanes: int, decodes: bool = False) -> None:
        self.size, self.decodes = vocabulary, decodes
        self.order1, self.order2 = np.zeros(vocabulary, np.int32), np.zeros(1 << CONTEXT_BITS, np.int32)
        self.last = self.before = np.zeros(lanes, np.int32)
        self.chosen = np.tile(np.array([1, 1, 4], np.int64), 16)
        self.seen, self.recent, self.step = np.zeros(vocabulary, np.int64), [], 0
        self._rank()

    def _rank(self) -> None:
        """Each id's part of the order-0 range; for the decoder also the id at every point of it."""
        if self.recent:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
        scale = ((1 << ID_BITS) - self.size << 20) // max(1, int(self.seen.sum()))
        part = 1 + (self.seen * scale >> 20)
        self.part, self.bound = part.astype(np.uint64), (np.cumsum(part) - part).astype(np.uint64)
        if self.decodes:
            self.id_at = np.repeat(np.arange(self.size, dtype=np.int32), part)

    def predict(self) -> None:
        self.context = (self.before * np.int32(0x2F0B4C47) ^ self.last * np.int32(0x1E3779B1)) >> np.int32(8) & np.int32((1 << CONTEXT_BITS) - 1)
        self.found1, self.found2 = self.order1.take(self.last), self.order2.take(self.context)
        self.guess1, self.guess2 = self.found1 >> 2, self.found2 >> 2
        self.state = ((self.found2 & 3) * 4 + (self.found1 & 3)) * 3
        counts = self.chosen.reshape(16, 3)
        share = 1 + counts * ((1 << CHOICE_BITS) - 3) // counts.sum(axis=1, keepdims=True)
        share[:, 2] = (1 << CHOICE_BITS) - share[:, 0] - share[:, 1]
        self.share = share.reshape(-1).astype(np.uint64)
        self.start = (np.cumsum(share, axis=1) - share).reshape(-1).astype(np.uint64)

    def learn(self, ids: np.ndarray, at: np.ndarray) -> None:
        """Take in the ids of a step; ``at`` is each lane's state plus its choice."""
        self.chosen += np.bincount(at, minlength=48)
        fresh = ids << 2
        for table, where, found, guess in ((self.order1, self.last, self.found1, self.guess1), (self.order2, self.context, self.found2, self.guess2)):
            sure = found & 3
            table[where] = np.where(guess == ids, found + (sure < 3), np.where(sure > 0, found - 1, fresh))
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.step += 1
        if self.step % 32 == 0 or self.step & (self.step - 1) == 0:
            self._rank()


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // LEAST_STEPS))
    return lanes, -(-n // lanes)


def _settle(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose range became too small; it is cut so that its upper word is settled, then widened by a word."""
    due = np.flatnonzero(span <= LOW_WORD)
    if len(due):
        rest = low[due] & LOW_WORD
        span[due] = np.minimum(span[due], (LOW_WORD - rest) + np.uint64(1)) << WORD
        span[due] = np.where(span[due] == 0, FULL, span[due])
        low[due] = rest << WORD
    return due


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code a block of ids, all below ``vocabulary``."""
    if not len(ids):
        return b""
    lanes, steps = _shape(len(ids))
    grid = np.zeros(lanes * steps, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, FULL)
    who, words = [], []
    for row in grid:
        model.predict()
        other = row != model.guess2
        miss = other & (row != model.guess1)
        at, unit = model.state + other + miss, span >> np.uint64(CHOICE_BITS)
        low += unit * model.start.take(at)
        span = unit * model.share.take(at)
        new = np.flatnonzero(miss)
        ids_new, unit = row.take(new), span.take(new) >> np.uint64(ID_BITS)
        low[new] += unit * model.bound.take(ids_new)
        span[new] = unit * model.part.take(ids_new)
        upper = low >> WORD
        due = _settle(low, span)
        who.append(due)
        words.append(upper[due])
        model.learn(row, at)
    everyone = np.arange(lanes)
    lane = np.concatenate([*who, everyone, everyone])
    word = np.concatenate([*words, low >> WORD, low & LOW_WORD]).astype("<u4")
    by_lane = np.argsort(lane, kind="stable")
    word, first = word[by_lane], np.searchsorted(lane[by_lane], everyone)
    # The decoder starts with two words of each lane and then reads one whenever the encoder wrote one.
    reads = np.concatenate([everyone, everyone, *who])
    order = np.argsort(reads, kind="stable")
    place = np.empty(len(reads), np.int64)
    place[order] = np.arange(len(reads)) - np.searchsorted(reads[order], everyone)[reads[order]]
    return word[first[reads] + place].tobytes()


def decode_ids(payload: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids of a coded block."""
    if not n:
        return np.zeros(0, "<u4")
    lanes, steps = _shape(n)
    words, model = np.frombuffer(payload, "<u4").astype(np.uint64), Model(vocabulary, lanes, decodes=True)
    code, at_word = (words[:lanes] << WORD) | words[lanes:2 * lanes], 2 * lanes
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, FULL)
    grid = np.empty((steps, lanes), np.int32)
    for step in range(steps):
        model.predict()
        unit = span >> np.uint64(CHOICE_BITS)
        point = (code - low) // unit
        miss = point >= model.start.take(model.state + 2)
        other = miss | (point >= model.start.take(model.state + 1))
        at = model.state + other + miss
        low += unit * model.start.take(at)
        span = unit * model.share.take(at)
        ids = np.where(other, model.guess1, model.guess2)
        new = np.flatnonzero(miss)
        unit = span.take(new) >> np.uint64(ID_BITS)
        found = model.id_at.take(((code.take(new) - low.take(new)) // unit).astype(np.int64))
        ids[new] = found
        low[new] += unit * model.bound.take(found)
        span[new] = unit * model.part.take(found)
        due = _settle(low, span)
        code[due] = (code[due] << WORD) | words[at_word:at_word + len(due)]
        at_word += len(due)
        model.learn(ids, at)
        grid[step] = ids
    return grid.T.reshape(-1)[:n].astype("<u4")


ship_by_value(__name__)
