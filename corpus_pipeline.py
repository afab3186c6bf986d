"""From raw documents to packed training sequences, in four stages.

Documents in no known language go first, then all but one of each group of near
duplicates; personal data in the remaining texts is masked, and the result is
packed into sequences.  Every stage reads what its predecessor wrote.

Stages keep the columns of the documents, except the last, which returns one row
per packed piece.  Every row counts as a document of its own, also where ids are
missing or shared.  Further columns may have any name, texts any length, and
without documents there are no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.fingerprints import near_duplicates
from starloom.llm.language import keep_known_languages
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import mask_personal_data
from starloom.session import scratch_path
from starloom.sources.tables import read_table


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text fits one of the labelled languages."""
    return keep_known_languages(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    path, key = scratch_path(spark, "keyed-documents"), "row_key"
    while key in (x.lower() for x in docs.columns):
        key += "_"
    # Stored, so that a row has the same key each time it is read.
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = near_duplicates(spark, keyed, doc_id=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = keyed.select(key, "doc_id").join(groups, key) \
        .groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return mask_personal_data(docs).withColumn("n_chars", F.coalesce(F.length("text"), "n_chars")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents below ``root``; each is stored and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
