"""Streaming jobs on hand-built arrival files, including a stop and restart."""

import datetime as dt
import json

from panelworks.sources.tables import CONFLICT_EVENTS, REGION_ALIASES
from panelworks.streaming.event_stream import stream_cell_counts, stream_clean_events, stream_country_year_counts
from panelworks.streaming.first_rows import FirstRows

T0 = dt.datetime(2020, 1, 1)


def event(eid, order, country, admin1, year, fatalities):
    return (eid, order, country, admin1, year, T0, "Civil unrest", "a", None,
            fatalities, 1.0, 2.0, "s", None, T0)


# Three arrival batches: E1 first coded in Boro, then a lower row_order moves it
# to Sud-Lure (spelled as a variant); E2 is re-sent as an exact copy.
ARRIVALS = [
    [event("E1", 5, "Aramesh", "Boro", 2010, 3), event("E2", 7, "Aramesh", "Boro", 2011, None)],
    [event("E2", 7, "Aramesh", "Boro", 2011, None), event("E3", 9, "Belloria", "X", 2011, 1)],
    [event("E1", 2, "Aramesh", "Sud Lure", 2010, 4)],
]


def stage(spark, landing, batch):
    spark.createDataFrame(ARRIVALS[batch], CONFLICT_EVENTS).coalesce(1).write.parquet(
        f"{landing}/arrival-{batch}"
    )


def test_cell_counts_move_with_a_lower_coding_and_survive_restart(spark, tmp_path):
    aliases = spark.createDataFrame([("Sud Lure", "Sud-Lure")], REGION_ALIASES)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stage(spark, landing, 0)
    stage(spark, landing, 1)
    first = {(r["region"], r["year"]): (r["events"], r["fatalities"])
             for r in stream_cell_counts(spark, landing, aliases, out, ckpt).collect()}
    assert first == {("Boro", 2010): (1, 3), ("Boro", 2011): (1, 0)}
    stage(spark, landing, 2)
    final = {(r["region"], r["year"]): (r["events"], r["fatalities"])
             for r in stream_cell_counts(spark, landing, aliases, out, ckpt).collect()}
    assert final == {("Sud-Lure", 2010): (1, 4), ("Boro", 2011): (1, 0)}


def test_country_year_counts(spark, tmp_path):
    landing = str(tmp_path / "in")
    for b in range(3):
        stage(spark, landing, b)
    got = {(r["country"], r["year"]): (r["events"], r["fatalities"])
           for r in stream_country_year_counts(spark, landing, str(tmp_path / "o"), str(tmp_path / "c")).collect()}
    assert got == {("Aramesh", 2010): (1, 4), ("Aramesh", 2011): (1, 0), ("Belloria", 2011): (1, 1)}


def test_clean_events_keep_lowest_row_order_across_restart(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    stage(spark, landing, 0)
    stream_clean_events(spark, landing, table, ckpt)
    stage(spark, landing, 1)
    stage(spark, landing, 2)
    rows = {r["event_id_cnty"]: r for r in stream_clean_events(spark, landing, table, ckpt).collect()}
    assert set(rows) == {"E1", "E2", "E3"}
    assert rows["E1"]["row_order"] == 2 and rows["E1"]["admin1"] == "Sud Lure"


def numbers(spark, rows):
    return spark.createDataFrame(rows, "id int, place int, value string")


def test_first_rows_of_many_batches(spark, tmp_path):
    schema = numbers(spark, []).schema
    table = FirstRows(spark, str(tmp_path / "t"), schema, ["id"], ["place"])
    assert table.read().collect() == []
    best, readers = {}, []
    for batch in range(9):
        rows = [(i, (i * 7 + batch * 5) % 11, f"{batch}") for i in range(batch, batch + 6)] if batch != 4 else []
        for row in rows:
            best[row[0]] = min(best.get(row[0], row), row)
        table.merge(numbers(spark, rows), batch)
        readers.append((table.read(), sorted(best.values())))
        for frame, expected in readers[-4:]:  # also tables that were opened before the last three batches
            assert sorted(map(tuple, frame.collect())) == expected
    assert len(json.loads(table.log.last()[1])["parts"]) == 2  # of eight batches and of one


def test_batches_that_run_again(spark, tmp_path, monkeypatch):
    table = FirstRows(spark, str(tmp_path / "t"), numbers(spark, []).schema, ["id"], ["place"])
    table.merge(numbers(spark, [(1, 5, "a")]), 0)
    table.merge(numbers(spark, [(1, 1, "not the rows of batch 0")]), 0)
    assert [tuple(r) for r in table.read().collect()] == [(1, 5, "a")]
    with monkeypatch.context() as stopped:  # before the batch is recorded
        stopped.setattr(table.log, "complete", lambda *_: None)
        table.merge(numbers(spark, [(1, 4, "b"), (2, 1, "c")]), 1)
    assert [tuple(r) for r in table.read().collect()] == [(1, 5, "a")]
    table.merge(numbers(spark, [(1, 4, "b"), (2, 1, "c")]), 1)
    assert sorted(map(tuple, table.read().collect())) == [(1, 4, "b"), (2, 1, "c")]


def test_counts_of_a_country_without_events(spark, tmp_path):
    aliases = spark.createDataFrame([("Sud Lure", "Sud-Lure")], REGION_ALIASES)
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    stage(spark, landing, 0)
    counts = stream_cell_counts(spark, landing, aliases, table, ckpt, country="Nowhere")
    assert counts.collect() == [] and counts.columns == ["region", "year", "events", "fatalities"]
