"""Document rows as the operators take them, and rows stored between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.session import scratch_root


def documents(docs: DataFrame) -> DataFrame:
    """Only doc_id (long) and text; a row without doc_id can't be named in a result and is left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps read it from there."""
    scratch_root(df.sparkSession)
    return df.checkpoint()
