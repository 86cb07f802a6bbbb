"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and
returns a DataFrame; all but the last return documents with the columns they
got.  ``run`` applies them to the documents of a folder and writes what each
returns below the shared checkpoint folder, so a failed run costs one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import exact_dedup, language_id, near_dedup, packing, passage_dedup
from panelworks.session import input_path, scratch_root


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose doc_id is among the chosen ones."""
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language: null, empty, or without a letter."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    return _only(docs, found.where(F.col("lang_pred") != language_id.UNKNOWN))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return _only(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return _only(docs, near_dedup.near_duplicates(docs).where("kept"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has, and documents of which nothing is left.

    Rows with equal doc_id are copies of one document, and all of them stay.
    """
    cleaned = passage_dedup.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words").dropDuplicates(["doc_id"])
    new = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    joined = docs.drop("text").join(
        cleaned.select("doc_id", F.col("text").alias("clean_text")), "doc_id"
    )
    return joined.select(*(new[c].alias(c) if c in new else c for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_examples(docs)


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("passage deduplication", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(input_path(folder, "documents"))
    target = f"{scratch_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
