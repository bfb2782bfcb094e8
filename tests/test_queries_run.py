"""Every named batch query runs on the smallest tables and returns its columns."""

import inspect
import os

import pytest

from inkstream.plans import queries as Q
from inkstream.plans import roundtrip

NAMED = sorted(
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and name != "publish_archive_table"
)


@pytest.fixture(scope="module")
def smallest(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", NAMED)
def test_query_runs(spark, smallest, name):
    df = getattr(Q, name)(spark, smallest)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns)) > 0


def test_round_trip_runs(spark, smallest):
    assert roundtrip.publish_roundtrip(spark, smallest).columns == ["key", "title"]


def test_every_query_is_named():
    assert len(NAMED) >= 35
