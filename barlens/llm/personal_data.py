"""Personal data by fixed forms, and by the words that usually stand before it.

Addresses, card numbers and phone numbers in their usual forms are the seeds.  The terms in front
of a seed are patterns, and patterns and identifiers make a graph: a pattern is trusted by the share
of its occurrences that a known identifier of one kind follows, and an identifier by the patterns it
follows.  Spark scores the graph in a few rounds, and what trusted patterns find joins the known
identifiers, so numbers and addresses in forms that no rule foresees are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.words import WordHasher, chunks, pair_hash, text_buffers
from barlens.session import fresh_dir

KINDS = ["email", "ip", "card", "phone"]
FORM_OF = {"email": "address", "ip": "dotted", "card": "number", "phone": "number"}
FILTER_BITS = 22

DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

# other writings of the same things: an address without a full domain, any dotted or spaced number
LOOSE = {"address": re.compile(rb"(?<![^\s<>()\[\]\"',;:])[^\s@<>()\[\]\"',;:]++@[^\s@<>()\[\]\"',;:]*[A-Za-z0-9]"),
         "dotted": re.compile(rb"(?<![0-9A-Za-z.:])[0-9]++(?:[.:][0-9]++){3,}+"),
         "number": re.compile(rb"(?<![0-9A-Za-z.])\(?[0-9](?:[ ()./-]{0,2}[0-9])++(?![0-9A-Za-z])")}

FOUND_SCHEMA = ("key long, doc_id long, mentions array<struct<kind: string, form: string, start: long, end: long, value: string, patterns: array<long>>>")


def passes_luhn(digits: bytes) -> bool:
    """The check digit rule of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(odd) - 48 * len(odd) + sum(2 * (d - 48) - 9 * (d > 52) for d in even)) % 10 == 0


def only_digits(text: bytes) -> bytes:
    return re.sub(rb"[^0-9]+", b"", text)


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, leftmost first; linear in the text, however long its words are."""
    done, at = 0, text.find(b"@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            begin = at
            while begin > done and chr(text[begin - 1]) in LOCAL_SIGNS:
                begin -= 1
            if begin < at:
                done = domain.end()
                yield begin, done
        at = text.find(b"@", max(at + 1, done))


LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def usual_forms(text: bytes) -> list[tuple[str, int, int]]:
    """Kind and byte span of everything in a usual form, by start, then in the order of ``KINDS``."""
    found = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip(b"0")) <= 3 and int(p[-9:]) <= 255 for p in m.group().split(b".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = only_digits(m.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if b"+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(only_digits(m.group())) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def other_forms(text: bytes, known: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Form and byte span of whatever else looks like an identifier and overlaps nothing known."""
    begins, ends = np.sort([a for _, a, _ in known]), np.sort([b for _, _, b in known])
    for form, pattern in LOOSE.items():
        if form == "address" and b"@" not in text:
            continue
        for m in pattern.finditer(text):
            if form == "number" and not 7 <= len(only_digits(m.group())) <= 19:
                continue
            if np.searchsorted(begins, m.end()) == np.searchsorted(ends, m.start(), "right"):
                yield form, *m.span()


def normal_value(form: str, text: bytes) -> str:
    """One writing for all writings of an identifier."""
    return (only_digits(text) if form == "number" else text.lower()).decode()


def context_hasher() -> WordHasher:
    """Splits texts into runs of letters and digits, A-Z in lower case."""
    hasher = WordHasher(fold_case=True)
    hasher.values[:48] = hasher.values[58:65] = hasher.values[91:97] = hasher.values[123:128] = 0
    return hasher


def _find_task(batches):
    """A row per text with everything in it that is, or looks like, an identifier, and the patterns before it: the last term and the last two."""
    hasher, key = context_hasher(), TaskContext.get().partitionId() << 40
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("mentions", pa.list_(pa.struct([
        ("kind", pa.string()), ("form", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("patterns", pa.list_(pa.int64()))])))])
    sign = np.zeros(256, bool)
    sign[48:58] = sign[64] = True
    for batch in batches:
        data, offsets = text_buffers(batch.column(1))
        for lo, hi in chunks(offsets):
            part, bound = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
            w = hasher.words(part, bound)
            chars = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
            some = np.concatenate(([0], np.cumsum(sign[part])))[bound]
            rows = [[] for _ in range(hi - lo)]
            for k in np.flatnonzero(np.diff(some)).tolist():
                text, base = part[bound[k]:bound[k + 1]].tobytes(), int(bound[k])
                usual = usual_forms(text)
                for kind, form, a, b in [(kind, FORM_OF[kind], a, b) for kind, a, b in usual] + [(None, *x) for x in other_forms(text, usual)]:
                    i = int(np.searchsorted(w.ends, base + a, "right")) - 1
                    before = [w.hashes[i:i + 1]] if i >= w.first[k] else []
                    if i > w.first[k]:
                        before.append(pair_hash(w.hashes[i - 1:i], w.hashes[i:i + 1]))
                    rows[k].append({"kind": kind, "form": form, "start": int(chars[base + a] - chars[base]), "end": int(chars[base + b] - chars[base]),
                                    "value": normal_value(form, text[a:b]), "patterns": [int(h.view(np.int64)[0]) for h in before]})
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(key, key + hi - lo)), batch.column(0)[lo:hi], pa.array(rows, schema.field("mentions").type)], schema=schema)
            key += hi - lo


def _occurrence_task(shared):
    """Rows (pattern, n): how often the patterns that a filter lets pass occur in a task's texts."""
    def run(batches):
        hasher, passing = context_hasher(), shared.value
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for lo, hi in chunks(offsets):
                w = hasher.words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                inner = np.ones(max(len(w.hashes) - 1, 0), bool)
                edge = w.first[1:-1]
                inner[edge[(edge > 0) & (edge < len(w.hashes))] - 1] = False
                both = np.concatenate((w.hashes, pair_hash(w.hashes[:-1], w.hashes[1:])[inner]))
                pattern, n = np.unique(both[passing[(both >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pattern.view(np.int64)), pa.array(n)], ["pattern", "n"])
    return run


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trusted_identifiers(edges: DataFrame, seeds: DataFrame, occurrences: DataFrame, least: float, min_known: int, rounds: int) -> DataFrame:
    """Known identifiers after some rounds over the graph: ``form``, ``value``, ``kind``.

    ``edges`` has ``pattern``, ``form``, ``value`` and ``n``.  A pattern that ``min_known`` different
    known identifiers of a kind follow is trusted by the share of its ``occurrences`` that they make up; an
    identifier becomes known once the trust of its patterns together reaches ``least``.
    """
    known = seeds.select("form", "value", "kind")
    for _ in range(rounds):
        trust = (edges.join(known, ["form", "value"]).groupBy("pattern", "form", "kind").agg(F.sum("n").alias("hits"), F.count("*").alias("different"))
                 .where(F.col("different") >= min_known).join(occurrences, "pattern")
                 .select("pattern", "form", "kind", F.least(F.col("hits") / (F.col("total") + 1), F.lit(0.999)).alias("trust")))
        score = (edges.join(trust, ["pattern", "form"]).groupBy("form", "value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("score"))
                 .where(F.col("score") >= least).groupBy("form", "value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))
        known = _stored(seeds.unionByName(score.join(seeds, ["form", "value"], "left_anti")), "known-identifiers")
    return known


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then in the order of ``KINDS``, with commas between."""
    placed = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], F.array_position(F.lit(KINDS), x["kind"]).alias("place"), x["end"], x["kind"])))
    return F.array_join(F.transform(placed, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame, least: float = 0.7, min_known: int = 3, rounds: int = 3) -> DataFrame:
    """Personal data in every whole text: ``doc_id``, ``usual`` and ``learnt``, arrays of ``kind``, ``start`` and ``end``.

    ``usual`` has what is written in a usual form; ``learnt`` has identifiers in other forms that
    trusted patterns lead to, at all places where they occur, and never overlaps ``usual``.  Positions count code points, and
    the end is exclusive.  One row per input row, repeated rows too; NULL and empty texts have empty
    arrays.  Reads ``doc_id`` and ``text`` and ignores other columns.
    """
    spark = docs.sparkSession
    found = _stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find_task, FOUND_SCHEMA), "identifiers")
    mentions = found.where("size(mentions) > 0").select("key", F.inline("mentions"))
    edges = _stored(mentions.select("form", "value", F.explode("patterns").alias("pattern")).groupBy("pattern", "form", "value").agg(F.count("*").alias("n")), "patterns")
    seeds = mentions.where("kind is not null").groupBy("form", "value").agg(F.min("kind").alias("kind"))
    several = edges.groupBy("pattern", "form").agg(F.count("*").alias("different")).where(F.col("different") >= min_known)
    passing = np.zeros(1 << FILTER_BITS, bool)
    slots = several.select(F.shiftrightunsigned("pattern", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()
    passing[slots["slot"].to_numpy(np.int64)] = True
    occurrences = (docs.select("text").mapInArrow(_occurrence_task(spark.sparkContext.broadcast(passing)), "pattern long, n long")
                   .groupBy("pattern").agg(F.sum("n").alias("total")).join(several.select("pattern").distinct(), "pattern"))
    known = trusted_identifiers(edges, _stored(seeds, "seeds"), _stored(occurrences, "pattern-occurrences"), least, min_known, rounds)
    learnt = (mentions.where("kind is null").drop("kind").join(known, ["form", "value"])
              .groupBy("key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("learnt")))
    usual = F.transform(F.filter("mentions", lambda x: x["kind"].isNotNull()), lambda x: F.struct(x["kind"], x["start"], x["end"]))
    return (found.select("key", "doc_id", usual.alias("usual")).join(learnt, "key", "left")
            .select("doc_id", "usual", F.coalesce("learnt", F.array().cast("array<struct<kind: string, start: long, end: long>>")).alias("learnt")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts and a digest of the usual forms, and the spans of everything found."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(usual, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("usual")), 256).alias("base_sha256"), joined(F.concat("usual", "learnt")).alias("spans"))


ship_by_value(__name__)
