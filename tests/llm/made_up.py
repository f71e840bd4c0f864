"""Made-up documents for the tests: random prose with near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string, hash string, part string"


def prose(rng: random.Random, n: int, words: int = 400) -> list[str]:
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def documents(seed: int = 3, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Ids and texts: every third text is a near copy of an earlier one; some are exact copies, empty, NULL, short or long."""
    rng, texts = random.Random(seed), []
    passage = prose(rng, 70)
    for i in range(n):
        if i % 3 == 2 and i > 5:
            words = list(texts[rng.randrange(len(texts))])
            for _ in range(rng.randrange(4)):
                if words:
                    words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        else:
            words = prose(rng, rng.choice([5, 40, 90, 200]))
            if i % 4 == 0:
                at = rng.randrange(len(words))
                words = words[:at] + passage[rng.randrange(30):] + words[at:]
        texts.append(words)
    rows = [(i + 1, rng.choice([" ", "  ", "\n"]).join(t)) for i, t in enumerate(texts)]
    long = " ".join(prose(rng, 30_000, 5_000))
    return rows + [(101, None), (102, ""), (103, " \t\n"), (104, "one"), (105, "one two"), (106, "One TWO"), (107, "é ü ß x"), (108, long), (109, long + " end"),
                   (110, "again and " * 60), (111, "word " * 45)]


def frame(spark, rows, repeat=()):
    """Rows with the columns of documents and others whose names an operator may use itself."""
    full = [(i, t, "en", "web", None if t is None else len(t), "x", "y", "z", "0") for i, t in [*rows, *repeat]]
    return spark.createDataFrame(full, SCHEMA).repartition(5)
