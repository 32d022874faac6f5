"""Catalogue documents from files, JSON Lines, struct flattening, strict drop."""

from __future__ import annotations

import datetime
import json

import pytest

from cragcast.operators.nested import drop_columns, flatten_structs
from cragcast.schemas import CATALOGUE_FILES, CRAGS


def _crag(number, country):
    return {"id": number, "country": country, "latitude": 53.0, "longitude": "-1.5"}


def _files(spark, bodies):
    at = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, f"{i}.json", "Wales", body, at) for i, body in enumerate(bodies)], CATALOGUE_FILES)


def test_flatten_structs_and_strict_drop(spark):
    df = spark.createDataFrame([], CRAGS)
    flat = flatten_structs(df)
    assert "routes.sectors" in flat.columns and "scraped_at" in flat.columns
    assert flatten_structs(df, sep="_").columns[-2] == "routes_sectors"
    with pytest.raises(KeyError):
        drop_columns(df, ["slug", "not_there"])
    assert "slug" not in drop_columns(df, ["slug", "not_there"], strict=False).columns
