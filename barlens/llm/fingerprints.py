"""Document fingerprints: a homomorphic hash of the multiset of a text's passages.

Each passage is hashed to a wide vector of bits, and a text's fingerprint is the sum of these
vectors, lane by lane, modulo 2**20.  So the order of passages doesn't matter, a passage is added
or taken away by adding or subtracting its vector, and texts that share passages have vectors that
point in similar directions.  A passage is a line or, within a line, a sentence.  All of it is
plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barlens.session import fresh_dir

PASSAGE_END = r"(?<=\n|[.!?;|] )(?=.)"
FIELD_BITS = 21
SHIFTS = range(FIELD_BITS)
ONES = 1 | 1 << FIELD_BITS | 1 << 2 * FIELD_BITS
MASK = (1 << FIELD_BITS - 1) - 1
FIELDS = ONES * MASK


def passage_hashes(text: Column) -> Column:
    """Hashes of all passages of a text; none for NULL or an empty text."""
    whole = F.coalesce(text, F.lit(""))
    return F.when(whole == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.split(whole, PASSAGE_END), lambda p: F.xxhash64(p)))


def lane_sums(hashes: Column) -> Column:
    """The fingerprint of passages with these hashes: their number, then three lanes to each long."""
    again = F.transform(hashes, lambda h: F.xxhash64(h))

    def lanes(source: Column, shift: int) -> Column:
        return F.aggregate(source, F.lit(0).cast("bigint"),
                           lambda total, h: (total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(FIELDS)))

    return F.array(F.size(hashes).cast("bigint").bitwiseAND(F.lit(MASK)), *(lanes(hashes, s) for s in SHIFTS), *(lanes(again, s) for s in SHIFTS))


def add_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of all passages of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(FIELDS)))


def remove_fingerprint(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of ``a`` without the passages of ``b``."""
    guard = ONES << (FIELD_BITS - 1)
    return F.zip_with(a, b, lambda x, y: (x + (F.lit(guard) - y)).bitwiseAND(F.lit(FIELDS)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common passages, 0 to 1: the cosine of the signed lanes.  Two empty texts are alike."""
    def signed(x: Column, lane: int, n: Column) -> Column:
        return (F.shiftrightunsigned(x, FIELD_BITS * lane).bitwiseAND(F.lit(MASK)) * 2 - n).cast("double")

    def product(p: Column, q: Column) -> Column:
        terms = F.zip_with(F.slice(p, 2, 2 * FIELD_BITS), F.slice(q, 2, 2 * FIELD_BITS),
                           lambda x, y: sum((signed(x, k, p[0]) * signed(y, k, q[0]) for k in range(1, 3)), signed(x, 0, p[0]) * signed(y, 0, q[0])))
        return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(a, b) / size)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint (array of longs) of a text column.

    Every row is fingerprinted on its own, repeated rows included.  NULL and empty texts have the
    fingerprint of no passage.  A column called ``name`` is replaced; all others stay.
    """
    hashes = f"_{name}_hashes"
    return df.withColumn(hashes, passage_hashes(F.col(text))).withColumn(name, lane_sums(F.col(hashes))).drop(hashes)


def successors(docs: DataFrame) -> DataFrame:
    """Each doc_id with the next one in descending order (``next_id``); the largest follows the smallest.

    ``n_chars`` is the length of its longest text, and ``text_hash`` tells which text stands for a
    repeated doc_id.  Ids are dealt out by range, so no task sees them all: only each range's largest
    is compared across ranges.
    """
    path = fresh_dir(docs.sparkSession, "order")
    text = F.coalesce("text", F.lit(""))
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.length(text)).alias("n_chars"), F.min(F.xxhash64(text)).alias("text_hash"))
    ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ids = docs.sparkSession.read.parquet(path)
    tops = ids.groupBy("part").agg(F.max("doc_id").alias("top"))
    below = (tops.withColumn("below", F.lag("top").over(W.orderBy("part"))).crossJoin(tops.agg(F.max("top").alias("highest")))
             .select("part", F.coalesce("below", "highest").alias("below")))
    return (ids.withColumn("inside", F.lead("doc_id").over(W.partitionBy("part").orderBy(F.desc("doc_id")))).join(below, "part")
            .select("doc_id", "n_chars", "text_hash", F.coalesce("inside", "below").alias("next_id")))


def with_edited_copies(docs: DataFrame) -> DataFrame:
    """Texts with a copy whose second half comes from the next document, in descending order of ``doc_id``.

    Returns ``doc_id``, ``text`` (NULL as empty), ``n_chars``, ``edited`` and ``next_lanes``, the next
    document's fingerprint, for every row that has a doc_id.  If rows repeat a doc_id, one of its texts
    stands for it as the next document.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    path = fresh_dir(docs.sparkSession, "successors")
    successors(docs).write.parquet(path)
    order = docs.sparkSession.read.parquet(path)
    hashes = order.select("doc_id", "text_hash")
    before = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to_id"), F.col("n_chars").alias("to_chars"))
    nth = F.count("*").over(W.partitionBy("doc_id").rowsBetween(W.unboundedPreceding, 0))
    given = (docs.join(hashes.join(before, "doc_id"), "doc_id").where(F.xxhash64("text").bitwiseXOR(F.col("text_hash")) == 0).withColumn("nth", nth).where("nth = 1"))
    given = (with_fingerprint(given, name="next_lanes")
             .select(F.col("to_id").alias("doc_id"), F.expr("substring(text, 1, to_chars div 2)").alias("head"), "next_lanes"))
    return (docs.join(given, "doc_id").withColumn("n_chars", F.length("text").cast("bigint"))
            .withColumn("edited", F.expr("concat(substring(text, 1, cast(n_chars - n_chars div 2 as int)), substring(head, 1, cast(n_chars div 2 as int)))"))
            .select("doc_id", "text", "n_chars", "edited", "next_lanes"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose second half comes from the next document."""
    both = with_edited_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    both = with_fingerprint(with_fingerprint(both, "text", "own_lanes"), "edited", "edited_lanes")
    own, edited, following = F.col("own_lanes"), F.col("edited_lanes"), F.col("next_lanes")
    return both.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text(own).alias("fingerprint"), as_text(edited).alias("edited_fingerprint"),
                       likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"))
