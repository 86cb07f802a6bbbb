"""CSV input and output with a header, NA for nulls and doubled quotes.

Exports keep cells as they are, so a written folder reads back unchanged.
Input files (event extracts, panels from other tools) are read the way the
study's scripts read them: a header row, cells trimmed of surrounding spaces,
empty cells and ``NA`` as missing, and column types either declared or
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.sources.csv_records import csv_records

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # ISO 8601 with microseconds, the precision of Spark timestamps.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing earlier output there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    trim: bool = False,
    timestamp_format: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files at ``path`` (a file, folder or glob) with a header row.

    With ``schema`` the columns are typed as declared and only the columns a
    query uses are parsed; without it the types are inferred, which costs one
    extra pass over the files.  ``trim`` removes spaces around every cell,
    as needed for hand-made extracts; it is off for folders written by
    :func:`write_csv`, which round-trip exactly.  ``timestamp_format``
    replaces the ISO 8601 pattern of the exports.  Empty cells and ``NA``
    are null either way.  ``multi_line`` reads cells that contain line feeds.
    It costs a second pass, so leave it off for large extracts without such
    cells.  Without a schema each file is then read by one task.
    """
    options = CSV_OPTIONS | {"multiLine": str(multi_line).lower()}
    if trim:
        options.update(ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true")
    if timestamp_format is not None:
        options["timestampFormat"] = timestamp_format
    if multi_line and schema is not None:
        return _parsed(csv_records(spark, path), schema, options)
    reader = spark.read.options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def _parsed(records: DataFrame, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """The cells of CSV records as the columns of ``schema``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {k: v for k, v in options.items() if k != "header"}
    return records.select(F.from_csv("record", columns, options).alias("r")).select("r.*")


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a delivered CSV extract with a header row into the columns of ``schema``.

    Spaces and tabs at both ends of a cell are dropped, inside quotes too; a
    cell that is then empty or ``NA`` is null.  Cells may contain commas,
    quotes, backslashes and line feeds, and a large file is read by many tasks.
    A cell that does not fit its type raises an error.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    cells = _parsed(csv_records(spark, path), texts, CSV_OPTIONS | {"multiLine": "true"})

    def typed(field: T.StructField):
        text = F.btrim(F.col(field.name), F.lit(" \t"))
        return F.when(~text.isin("", "NA"), text).cast(field.dataType).alias(field.name)

    return cells.select(*[typed(f) for f in schema.fields])
