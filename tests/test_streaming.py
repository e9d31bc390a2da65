"""Streaming jobs reach the batch answer across restarts, late and repeated rows."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from stancekit.operators import replies as rp
from stancekit.schemas import ANNOTATIONS, NOTES, REPLIES
from stancekit.sources.snapshots import SnapshotTable
from stancekit.streaming.labelling import stream_label_direct
from stancekit.streaming.notes import merge_note_batch, stream_note_counts_hourly
from stancekit.streaming.replies import stream_current_replies

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _deliver(df, source, k):
    df.coalesce(1).write.mode("overwrite").parquet(f"{source}/b{k:05d}")


def test_stream_current_replies_with_restarts(spark, scratch):
    base = scratch("stream-replies")
    rows = [
        (i, i % 5, 1, "m", 1 + (i % 2), T0, T0 + dt.timedelta(seconds=i % 7) if i % 9 else None, None if i % 8 == 0 else f"r{i}", None)
        for i in range(80)
    ]
    rows += rows[10:14]  # delivered twice
    df = spark.createDataFrame(rows, REPLIES)
    chunks = [df.where(F.col("reply_id") % 4 == k) for k in range(4)]
    for k, chunk in enumerate(chunks):
        _deliver(chunk, f"{base}/src", k)
        if k % 2 == 1:
            result = stream_current_replies(spark, f"{base}/src/b*", f"{base}/table", f"{base}/ckpt", files_per_batch=1)
    assert sorted(result.collect()) == sorted(rp.current_replies(df).collect())


def test_stream_hourly_counts_keep_late_notes(spark, scratch):
    base = scratch("stream-notes")
    hour = 3_600_000
    start = 1704067200000
    def note(i, millis):
        return (i, "A", millis, 1, "NOT_MISLEADING", None, None, None, *([0] * 13), "s", 0, 0)
    early = [note(i, start + i * hour) for i in range(50)]
    late = [note(100 + i, start + i * hour) for i in range(5)]  # weeks late
    very_late = [note(300 + i, start - (24 * 400 + i) * hour) for i in range(3)]  # over a year late
    later = [note(200 + i, start + (24 * 40 + i) * hour) for i in range(5)]
    repeat = early[:3]
    batches = [early, later, late + repeat, very_late + early[5:7]]
    for k, b in enumerate(batches):
        _deliver(spark.createDataFrame(b, NOTES), f"{base}/src", k)
        result = stream_note_counts_hourly(spark, f"{base}/src/b*", f"{base}/table", f"{base}/ckpt", files_per_batch=1)
    everything = spark.createDataFrame(early + late + later + repeat + very_late, NOTES)
    expect = everything.dropDuplicates(["noteId"]).groupBy(F.date_trunc("hour", F.timestamp_millis("createdAtMillis")).alias("hour")).count()
    assert sorted(result.collect()) == sorted(expect.collect())


class PlannedCounts(SnapshotTable):
    """Keeps the plan of the last counts that were committed."""

    def commit(self, df, version=None):
        self.plan = df._jdf.queryExecution().executedPlan().toString()
        return super().commit(df, version)


def test_hourly_counts_read_seen_notes_once_and_keep_odd_rows(spark, scratch):
    base, hour, start = scratch("merge-notes"), 3_600_000, 1704067200000
    counts = PlannedCounts(spark, f"{base}/counts")
    batches = [
        [(1, start), (2, start + 5), (2, start + 5), (3, None)],  # a note without a time is in no hour
        [(4, start + 40 * 24 * hour), (2, start + 5)],  # another month, and a copy
        [(3, None), (3, None)],
        [(5, start + hour), (None, start + 1), (None, start + 1)],  # rows without an id count as one note a batch
        [],
    ]
    for k, rows in enumerate(batches, 1):
        merge_note_batch(spark, spark.createDataFrame(rows, "noteId long, createdAtMillis long"), f"{base}/seen", counts, k)
        if k == 2:
            assert counts.plan.count("FileScan") == 2 and "Join" not in counts.plan  # the seen notes and the counts so far
            merge_note_batch(spark, spark.createDataFrame(rows, "noteId long, createdAtMillis long"), f"{base}/seen", counts, k)
    got = {r[0]: r[1] for r in counts.read().select(F.unix_millis("hour"), "notes").collect()}
    assert got == {start: 3, start + hour: 1, start + 40 * 24 * hour: 1}


class Echo:
    def __init__(self, acc):
        self.acc = acc

    def __call__(self):
        acc = self.acc

        def call(p):
            acc.add(1)
            return p[-3:]

        return call


def test_resumable_labelling_calls_each_row_once(spark, scratch):
    base = scratch("stream-label")
    acc = spark.sparkContext.accumulator(0)
    rows = [(i, "t", f"text {i}", *([None] * 29)) for i in range(30)] + [(3, "t", "text 3", *([None] * 29))]
    df = spark.createDataFrame(rows, ANNOTATIONS)
    for k in range(3):
        _deliver(df.where(F.col("post_id") % 3 == k), f"{base}/src", k)
        out = stream_label_direct(spark, f"{base}/src/b*", "Q {tweet}", Echo(acc), f"{base}/out", f"{base}/ckpt", files_per_batch=1)
    assert out.count() == 31
    assert acc.value == 31
    assert sorted(r["llm_label"] for r in out.collect()) == sorted(f"text {i}"[-3:] for i in list(range(30)) + [3])


class StopsAfter:
    """A model that logs what it answers in a folder and fails once the folder holds ``limit`` answers."""

    def __init__(self, folder, limit):
        self.folder, self.limit = folder, limit

    def __call__(self):
        def call(prompt):
            if len(os.listdir(self.folder)) >= self.limit:
                raise TimeoutError("stopped for the test")
            open(os.path.join(self.folder, f"{prompt.split()[-1]}-{uuid.uuid4().hex}"), "w").close()
            return prompt.split()[-1]

        return call


def test_rows_answered_before_a_stop_are_not_sent_again(spark, scratch, tmp_path):
    base = scratch("stream-stop")
    rows = [(i, "t", f"text {i}", *([None] * 29)) for i in range(40)] + [(99, "t", None, *([None] * 29))]
    _deliver(spark.createDataFrame(rows, ANNOTATIONS), f"{base}/src", 0)

    def run(limit):
        client = StopsAfter(str(tmp_path), limit)
        return stream_label_direct(spark, f"{base}/src/b*", "Q {tweet}", client, f"{base}/out", f"{base}/ckpt", max_attempts=1)

    with pytest.raises(Exception, match="stopped for the test"):
        run(25)
    assert 25 <= len(os.listdir(tmp_path)) < 40
    out = run(1000)
    assert sorted((r.post_id, r.llm_label) for r in out.collect()) == [*((i, str(i)) for i in range(40)), (99, None)]
    assert len(os.listdir(tmp_path)) == 40
