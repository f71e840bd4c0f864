"""Personal data against plain regular expressions, and identifiers learnt from their context.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from made_up import documents, frame

from barlens.llm.personal_data import document_personal_data, find_personal_data

ODD = ["a@b.c_d@e.f g@h, @i.j k@l.m.n.@o.p", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1111", "4111111111111111 x 4111111111111112",
       "+1 (743) 555-3824, +12 +123456789 +1234567890123456 +44 20 7946 0958.", "é+49 30 901820 ü a@bß.de ñ@x.y é.a@x.y", "9" * 3000 + "." + "1.2.3", "a" * 5000 + "@" + "b" * 5000,
       "00000000000000 +1.2.3.4.5.6.7.8.9.0", "x@y.z" * 40, "+1\n2345678901 5500 0000 0000 0004", "a\x00b@c.d"]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text: str | None) -> list[str]:
    """The usual forms by their plain expressions."""
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    for place, (kind, pattern, good) in enumerate(rules):
        out += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if good(m)]
    return [x for _, _, x in sorted(out)]


def check(rows, docs):
    assert len(rows) == len(docs)
    for r in rows:
        want = plain(docs[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k) for x in want) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(","))if want else True


def test_usual_forms_of_documents(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
        check(document_personal_data(spark, data_dir).collect(), docs)


def test_usual_forms_of_odd_texts(spark, tmp_path):
    rng = random.Random(9)
    noise = ["".join(rng.choice("01 .-+@ab()é") for _ in range(60)) for _ in range(300)]
    rows = [*documents(n=6), *enumerate(ODD + noise, 1000)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    check(document_personal_data(spark, str(tmp_path)).collect(), dict(rows))


def test_patterns_lead_to_unseen_identifiers(spark):
    rng = random.Random(2)
    number = lambda: f"{rng.randrange(200, 999)} {rng.randrange(1000, 9999)} {rng.randrange(10, 99)}"
    known = [(i, f"words and more, reach me on +1 {number()} or not") for i in range(8)]
    unseen = [(100 + i, f"someone will reach me on {number()} later") for i in range(4)]
    orders = [(200 + i, f"your order {number()} and more {number()}") for i in range(20)]
    again = unseen[0][1].split("me on ")[1].split(" later")[0].replace(" ", "-")
    rows = known + unseen + orders + [(300, f"the number {again} again"), (301, "more text and no number"), (302, None), (303, "")]
    got = {r.doc_id: r for r in find_personal_data(frame(spark, rows)).collect()}
    texts = dict(rows)
    for i, _ in unseen:
        (x,) = got[i].learnt
        assert x.kind == "phone" and texts[i][x.start:x.end] == texts[i].split("me on ")[1].split(" later")[0]
    assert [(x.kind, texts[300][x.start:x.end]) for x in got[300].learnt] == [("phone", again)]
    assert all(len(got[i].usual) == 1 and not got[i].learnt for i, _ in known)
    assert not any(got[i].learnt or got[i].usual for i, _ in orders + rows[-3:])


@pytest.mark.parametrize("repeat", [0, 1])
def test_empty_table_and_repeated_rows(spark, repeat):
    rows = [(1, "a@b.c"), (1, "a@b.c")] * repeat
    got = find_personal_data(frame(spark, rows) if rows else frame(spark, [(1, "x")]).limit(0)).collect()
    assert [[(x.kind, x.start, x.end) for x in r.usual] for r in got] == [[("email", 0, 5)]] * len(rows)
