"""Approximate monitoring jobs against exact values, within their stated error."""

import os

import numpy as np
import pandas as pd
import pytest

from panelworks.plans import events, geography


@pytest.fixture(params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_events_within_five_percent(spark, folder):
    raw = pd.read_parquet(os.path.join(folder, "conflict_events.parquet"))
    exact = raw.groupby(["country", "year"]).agg(
        distinct=("event_id_cnty", "nunique"), rows=("event_id_cnty", "size")
    )
    got = events.approx_distinct_events(spark, folder).toPandas().set_index(["country", "year"])
    assert set(got.index) == set(exact.index)
    joined = got.join(exact)
    assert (joined["n_rows"] == joined["rows"]).all()
    rel = (joined["approx_events"] - joined["distinct"]).abs() / joined["distinct"]
    assert rel.max() <= 0.05


def test_distance_quantiles_within_rank_error(spark, folder):
    dist = pd.read_parquet(os.path.join(folder, "distance_events.parquet")).dropna(
        subset=["dist_border_km"]
    )
    got = geography.approx_distance_quantiles(spark, folder).toPandas().set_index("country")
    assert set(got.index) == set(dist["country"])
    for country, values in dist.groupby("country")["dist_border_km"]:
        v = np.sort(values.to_numpy())
        m = len(v)
        assert got.loc[country, "n"] == m
        for p, col in ((0.5, "p50_km"), (0.9, "p90_km")):
            value = got.loc[country, col]
            ranks = np.flatnonzero(v == value) + 1
            assert len(ranks), f"{col} of {country} is not one of its values"
            assert np.abs(ranks - p * m).min() <= 0.01 * m + 1
