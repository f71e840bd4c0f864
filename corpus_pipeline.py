"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and is written to the shared folder
before the next one starts, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.language_id import UNKNOWN, identify_languages, train_language_filters
from barlens.llm.mixing import mix_sources
from barlens.llm.near_duplicates import near_duplicates
from barlens.llm.packing import pack_documents
from barlens.llm.repeated_passages import remove_repeats
from barlens.session import fresh_dir

SOURCE_WEIGHTS = [3, 1, 2]
LEAST_KNOWN = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and set ``lang`` to the one found.

    A language is recognised if it is marked by a tenth of the text's n-grams or more.
    """
    found = (identify_languages(docs, train_language_filters(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("known") >= LEAST_KNOWN))
             .select("doc_id", "lang_pred").dropDuplicates(["doc_id"]))
    return docs.join(found, "doc_id").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 50 words or more that an earlier document has; texts that lose every word go."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs.where("doc_id is not null"), keep=rest).where("n_removed < n_words or n_words = 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources towards their weights: one and a half times all words, and each source once to twice, so that all documents stay."""
    times = (mix_sources(docs, SOURCE_WEIGHTS, least=1).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("_times"))
             .dropDuplicates(["doc_id"]))
    return docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
