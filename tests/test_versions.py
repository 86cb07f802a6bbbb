"""Stored tables: reuse, replacement, and readers of a table that is replaced."""

import os

import pytest

from panelworks import session, versions


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Build a one-number table from an input file; returns the number and how often it was built."""
    monkeypatch.setattr(versions, "table_path", lambda spark, kind, *parts: f"{tmp_path}/tables/{session.fingerprint(kind, *parts)}")
    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    built = []

    def build():
        built.append(len(built))
        return spark.range(1).selectExpr(f"{len(built)} as n")

    def get(parameter=0):
        return versions.stored_table(spark, "answer", str(tmp_path), ["numbers"], [parameter], build)

    get.built, get.folder = built, tmp_path
    return get


def test_reused_until_inputs_parameters_or_code_change(spark, store, monkeypatch):
    assert [store().first().n, store().first().n] == [1, 1]
    assert store(5).first().n == 2 and store().first().n == 1
    spark.range(4).write.mode("append").parquet(f"{store.folder}/numbers.parquet")
    assert [store().first().n, store().first().n] == [3, 3]
    monkeypatch.setattr(versions, "code_version", lambda: "another")
    assert [store().first().n, store().first().n] == [4, 4]


def test_old_versions_go_and_open_readers_keep_working(store, monkeypatch):
    opened = store()
    for code in range(3 * versions.KEPT):
        monkeypatch.setattr(versions, "code_version", lambda code=code: str(code))
        newer = store()
        if code == versions.KEPT - 2:
            assert opened.first().n == 1
    assert newer.first().n == 1 + 3 * versions.KEPT
    [table] = os.listdir(f"{store.folder}/tables")
    assert len(os.listdir(f"{store.folder}/tables/{table}")) == versions.KEPT + 1


def test_an_unfinished_build_leaves_the_table_as_it_was(spark, store, tmp_path):
    assert store().first().n == 1
    [table] = os.listdir(f"{tmp_path}/tables")
    log = versions.VersionLog(spark, f"{tmp_path}/tables/{table}")
    assert [log.claim(), log.claim()] == [2, 3]  # two builders at once; neither ends
    assert store().first().n == 1 and len(store.built) == 1
    log.claim(), log.claim()  # the last one has begun to write over the folder of the first version
    assert log.current() is None and store().first().n == 2


def test_code_version_covers_the_modules_that_build_tables():
    assert len(versions.code_version()) == 40 and versions.code_version() == versions.code_version()
