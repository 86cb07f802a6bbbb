"""CSV sources: hand-made extracts and exact round trips of written folders."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from panelworks.sources.csv import read_csv, read_extract, write_csv
from panelworks.sources.tables import CONFLICT_EVENTS, read_table
from tests.helpers import assert_same_rows


def test_extract_with_padding_missing_cells_and_quotes(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(
        "region,year,events,share,note\n"
        "  Sud-Lure , 2015 ,3, 0.5 ,\"a, b\"\n"
        "Fahe,2016,NA,,plain\n"
        "\"Boucle du Vekeke\",2017,12,1.25,\"say \"\"hi\"\"\"\n"
    )
    df = read_csv(spark, str(path), trim=True)
    types = dict(df.dtypes)
    assert types["year"] == "int" and types["events"] == "int" and types["share"] == "double"
    rows = {r["region"]: r for r in df.collect()}
    assert set(rows) == {"Sud-Lure", "Fahe", "Boucle du Vekeke"}
    assert rows["Sud-Lure"]["year"] == 2015 and rows["Sud-Lure"]["note"] == "a, b"
    assert rows["Fahe"]["events"] is None and rows["Fahe"]["share"] is None
    assert rows["Boucle du Vekeke"]["note"] == 'say "hi"'


def test_event_log_round_trip(spark, small, tmp_path):
    events = read_table(spark, small, "conflict_events")
    write_csv(events, str(tmp_path / "events"))
    back = read_csv(spark, str(tmp_path / "events"), CONFLICT_EVENTS)
    assert_same_rows(back.toPandas(), events.toPandas())


def test_declared_timestamps(spark, tmp_path):
    path = tmp_path / "times.csv"
    path.write_text("id,at\nE1,2020-03-04 05:06:07\nE2,NA\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("at", T.TimestampType())])
    df = read_csv(spark, str(path), schema, timestamp_format="yyyy-MM-dd HH:mm:ss")
    rows = {r["id"]: r["at"] for r in df.collect()}
    assert rows == {"E1": dt.datetime(2020, 3, 4, 5, 6, 7), "E2": None}


def test_delivered_extract_cells(spark, tmp_path):
    """Padding, missing cells and special characters, all made up for the test."""
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    cells = [" \tSud ", "a,b", 'say "hi"', "back\\slash", "ends\\", "two\nlines", "", "  ", "NA", " NA\t", None]
    rows = spark.createDataFrame([(c, i) for i, c in enumerate(cells)], schema)
    write_csv(rows, str(tmp_path / "extract"))
    found = {r["n"]: r["name"] for r in read_extract(spark, str(tmp_path / "extract"), schema).collect()}
    assert [found[i] for i in range(len(cells))] == ["Sud", *cells[1:6], None, None, None, None, None]


@pytest.mark.parametrize(("block_bytes", "ending"), [(64, "\n"), (300, "\r\n"), (1 << 27, "\n")])
def test_one_file_with_line_feeds_in_cells_is_read_in_blocks(spark, tmp_path, block_bytes, ending):
    rng = random.Random(block_bytes)
    parts = ["a", "b c", ",", '"', "\n", "\n\n", "é", "\\", "x" * 40, "'"]
    rows = [[str(i), "".join(rng.choice(parts) for _ in range(rng.randrange(9))) + "."] for i in range(300)]
    rows.append(["300", "long\n" * 200 + "."])
    for name, some in (("a.csv", rows[:200]), ("b.csv", rows[200:]), ("c.csv", [])):
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.writer(file, lineterminator=ending)
            writer.writerows([["id", "two\nlines"], *some])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        found = read_extract(spark, str(tmp_path), T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())]))
        assert sorted(tuple(r) for r in found.collect()) == sorted((int(i), text.strip(" \t")) for i, text in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
