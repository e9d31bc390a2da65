"""Keyed tables: merges leave existing files alone, replays change nothing, compaction keeps the rows."""

import datetime as dt
import os

from stancekit.operators import replies as rp
from stancekit.schemas import REPLIES
from stancekit.sources.keyed import KeyedTable

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _replies(spark, ids, attempt=1):
    rows = [(i, i, 1, "m", attempt, T0, T0 + dt.timedelta(seconds=i), f"r{i}-{attempt}", None) for i in ids]
    return spark.createDataFrame(rows, REPLIES)


def _files(path):
    return {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path) if f.endswith(".parquet")}


def test_a_batch_over_all_keys_leaves_existing_files_alone(spark, scratch):
    path = scratch("keyed").removeprefix("file:")
    table = KeyedTable(spark, path, rp.current_replies)
    assert table.read() is None
    first, second = _replies(spark, range(200)), _replies(spark, range(250), attempt=2)
    table.merge(first)
    before = _files(path)
    for _ in range(2):  # the second time is a replay
        table.merge(second)
        assert before.items() <= _files(path).items()
        assert sorted(table.read().collect()) == sorted(rp.current_replies(first.unionByName(second)).collect())

    smaller = table.compact(scratch("keyed-compact"))
    assert spark.read.parquet(smaller.path).count() == 250
    smaller.merge(first)
    assert sorted(smaller.read().collect()) == sorted(table.read().collect())


def test_an_empty_batch_changes_nothing(spark, scratch):
    table = KeyedTable(spark, scratch("keyed-empty"), rp.current_replies)
    table.merge(_replies(spark, []))
    assert table.read().count() == 0
    table.merge(_replies(spark, range(5)))
    table.merge(_replies(spark, []))
    assert table.read().count() == 5
