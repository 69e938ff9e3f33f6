"""Cleaning and packing of a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of the documents table and
``folder`` the tables beside it, and works on all documents that the stage before it kept. Between
stages the documents are written as Parquet and read again, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.llm.language_id import fit_languages, identify_languages
from tgraph.llm.near_duplicates import near_duplicate_groups
from tgraph.llm.packing import pack_documents
from tgraph.llm.quality import classify_quality, trusted_documents
from tgraph.llm.tables import small_side, with_row_key
from tgraph.session import materialize


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but for those whose ``row_key`` is in ``dropped``."""
    return rows.join(small_side(materialize(dropped.select("row_key"), "dropped")), "row_key", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the identified language; drop documents in none of the known ones."""
    found = identify_languages(docs, fit_languages(docs), keep=docs.columns)
    return found.where(~F.col("rejected")).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are far less predictable than trusted text of their language.

    Every row is judged by its own text, also where rows share a ``doc_id`` or have none.
    """
    rows = with_row_key(docs)
    verdicts = classify_quality(rows, trusted_documents(spark, folder), keep=["row_key"])
    return without(rows, verdicts.where("rejected")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep exactly one row: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come after all others. Among rows with the same one, the hash of the
    text decides, and of equal rows any one stays.
    """
    rows = with_row_key(docs)
    groups = near_duplicate_groups(rows.withColumn("doc_id", F.col("row_key"))).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "row_key")
    members = materialize(rows.select("row_key", order.alias("place")).join(groups, "row_key"), "members")
    first = members.groupBy("component_id").agg(F.min("place")["row_key"].alias("row_key"))
    return without(rows, members.join(first, "row_key", "left_anti")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences; one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
