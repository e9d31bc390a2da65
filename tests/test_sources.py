"""CSV and TSV dialects: lossless round trips, strict reads, counts."""

import csv
import glob
import os

import pytest
from pyspark.sql import DataFrameWriter

from stancekit.plans.notes_jobs import load_notes_export
from stancekit.schemas import NOTES
from stancekit.sources import csv as scsv
from stancekit.sources import notes_export as ne

# Made-up texts covering the awkward cases of spreadsheet exports.
TEXTS = [
    (1, "topic", "plain"),
    (2, None, "line one\n\nline three "),
    (3, "", "tab\there, CR\r\nand \\backslash\\"),
    (4, "  outer  ", '"starts with a quote'),
    (5, "x,\"y\"", "non-ASCII — café \U0001F600"),
    (6, "NA", ""),
    (7, "-1", None),
    (8, "trailing space ", " leading space"),
]
SCHEMA = "post_id bigint, topic string, tweet string"


def test_csv_round_trip_is_lossless(spark, scratch):
    path = scratch("csv")
    df = spark.createDataFrame(TEXTS, SCHEMA)
    scsv.write_csv(df.repartition(3), path)
    back = scsv.read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_matches_python_csv_module(spark, scratch):
    path = scratch("csv-single")
    df = spark.createDataFrame(TEXTS, SCHEMA)
    scsv.write_csv(df, path, single_file=True)
    (part,) = glob.glob(os.path.join(path.replace("file:", ""), "*.csv"))
    with open(part, newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["post_id", "topic", "tweet"]
    expected = {str(i): (t or "", w or "") for i, t, w in TEXTS}
    assert {r[0]: (r[1], r[2]) for r in rows[1:]} == expected


def test_csv_read_fails_on_malformed_and_header_mismatch(spark, scratch):
    path = scratch("bad-csv")
    os.makedirs(path.replace("file:", ""))
    with open(os.path.join(path.replace("file:", ""), "a.csv"), "w") as fh:
        fh.write('post_id,topic,tweet\n1,a,b\nnot-a-number,a,b\n')
    with pytest.raises(Exception):
        scsv.read_csv(spark, path, schema=SCHEMA).collect()
    with pytest.raises(Exception):
        scsv.read_csv(spark, path, schema="id bigint, topic string, tweet string").collect()


def test_coded_csv_reads_by_header_and_nulls_sentinel(spark, scratch):
    from stancekit.schemas import CODE_COLUMNS

    path = scratch("coded")
    os.makedirs(path.replace("file:", ""))
    cols = list(reversed(CODE_COLUMNS)) + ["tweet", "topic", "post_id"]
    values = {c: "-1" for c in CODE_COLUMNS}
    values.update(i1="0", i2="2", r1="", tweet='"a\nb"', topic="-1", post_id="1234567890123456789")
    with open(os.path.join(path.replace("file:", ""), "a.csv"), "w") as fh:
        fh.write(",".join(cols) + "\n" + ",".join(values[c] for c in cols) + "\n")
    r = scsv.read_coded_csv(spark, path).first()
    assert r["post_id"] == 1234567890123456789
    assert (r["i1"], r["i2"], r["i3"], r["r1"]) == (0, 2, None, None)
    assert r["tweet"] == "a\nb" and r["topic"] == "-1"


NOTE = [1300000000000000001, "AB" * 32, 1611532800000, 1200000000000000001, "NOT_MISLEADING", None, None, None] + [0] * 13


def _note(i, summary):
    row = list(NOTE)
    row[0] += i
    return tuple(row + [summary, 0, 0])


def test_tsv_counts_and_quarantine(spark, scratch):
    summaries = ["plain", "two\nlines", "tab\there", 'quote " inside', "", None, "trailing  "]
    df = spark.createDataFrame([_note(i, s) for i, s in enumerate(summaries)], NOTES)
    path = scratch("tsv")
    ne.write_tsv(df, path, single_file=True)
    assert ne.row_count(ne.read_tsv(spark, path)).first()["records"] == len(summaries)
    assert ne.line_count(spark, path).first()["lines"] == len(summaries) + 1
    folder = path.replace("file:", "")
    (part,) = glob.glob(os.path.join(folder, "*.csv"))
    with open(part, "a") as fh:
        fh.write("bad\t1\n" + "x\t" * 23 + "x\n")
    crc = os.path.join(folder, "." + os.path.basename(part) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    good, bad = ne.load_with_quarantine(spark, f"{path}/*.csv")
    assert sorted(good.collect()) == sorted(df.collect())
    assert bad.count() == 2 and bad.where("file is null").count() == 0
    with pytest.raises(Exception):
        ne.row_count(ne.read_tsv(spark, path)).collect()


def test_only_spoilt_shards_are_parsed_again_for_the_quarantine(spark, scratch, tmp_path, monkeypatch):
    header = "\t".join(NOTES.fieldNames())
    line = lambda i, flag="0": "\t".join([str(i), "AB", "5", "7", "NOT_MISLEADING", "", "", "", flag, *["0"] * 12, "made up", "0", "0"])
    shards = {  # made up for the test, some of it malformed on purpose
        "a sound one": [line(1), line(1)],
        "b [spoilt] 100%": [line(2), "not-a-number", line(3, "x"), line("")],
        "c header only": [],
        "d spoilt": ["1\t2\t3"],
        "e sound": [line(4)],
    }
    for name, lines in shards.items():
        (tmp_path / f"{name}.tsv").write_text("\n".join([header, *lines]) + "\n")
    (tmp_path / "f empty.tsv").touch()

    def loaded(pattern):
        out = scratch("loaded")
        notes = load_notes_export(spark, pattern, out)
        rows = spark.read.parquet(f"{out}/quarantine").collect()
        return sorted(r["noteId"] for r in notes.collect()), sorted((os.path.basename(r["file"])[0], r["record"][:12]) for r in rows)

    write = DataFrameWriter.parquet

    def without_sound_shards(self, path, *args, **kwargs):
        if path.endswith("/quarantine"):
            for shard in tmp_path.glob("[acef] *.tsv"):
                shard.unlink()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", without_sound_shards)
    good, bad = loaded(f"file:{tmp_path}/*.tsv")
    assert good == [1, 1, 2, 4]
    assert [f for f, _ in bad] == ["b", "b", "b", "d"] and ("d", "1\t2\t3") in bad
    (tmp_path / "a sound one.tsv").write_text(f"{header}\n{line(5)}\n")
    assert loaded(f"file:{tmp_path}/a*.tsv") == ([5], [])


def test_line_count_of_empty_folder_is_zero(spark, scratch):
    path = scratch("empty")
    os.makedirs(path.replace("file:", ""))
    open(os.path.join(path.replace("file:", ""), "e.csv"), "w").close()
    assert ne.line_count(spark, path).first()["lines"] == 0
