"""Phrases of two to four words that belong together, the best of each language.

A phrase of words ``w`` scores 2a / (l + r): ``a`` is how often it occurs, ``l`` and ``r`` how often its two parts do where it
is cut at its weakest place.  Phrases grow word by word.  No phrase that starts with ``p`` occurs more often than ``p``,
so the counts of ``p`` and of its beginning bound the scores of all that can grow from it.  Only phrases whose bound
reaches the score that the last reported phrase is sure to have are grown, the most promising of each language together,
since every step of growth reads the corpus once.  Should the last reported phrase turn out below that score, the
search goes on with a lower one.

Texts that are null or empty have no words; a language that is null counts as ``und``.  Repeated rows count as often as
they occur, a table without rows gives none, and columns besides the language and the text play no part.  Long texts
are read in one piece, and nothing else in memory depends on the size of the corpus: what a task knows about frequent
phrases is a bitmap of fixed size, whose rare false answers cost a count but change none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancekit.llm.encoding import text_slices
from stancekit.session import work_dir

#: Bytes of text counted at once; a longer text is counted alone.
SLICE_BYTES = 4 << 20
#: Bits of a set of phrases, as a power of two: 8 MB each.
SET_BITS = 26
LONGEST = 4
#: What each byte is: part of a word, a blank between words, or an end of a piece that no phrase crosses.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = 1
_KINDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, n bigint"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word as its place among the different words, these words in lower case, and the piece that each word stands in."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    ends = np.frombuffer(lowered.buffers()[1], np.int32)[lowered.offset : lowered.offset + len(lowered) + 1]
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kinds = _KINDS[data]
    inside = kinds == 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, inside.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    pieces = np.cumsum(kinds == 2, dtype=np.int32)[at] + np.searchsorted(ends[1:], at, side="right")
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary, pieces


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of the phrase without its last word."""
    mixed = (before ^ (before >> np.uint64(29))) * _FACTOR
    return mixed + word


def _bit(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) * _FACTOR) >> np.uint64(64 - SET_BITS)


def _in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _bit(hashes)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrase_set(phrases: DataFrame):
    """A broadcast bitmap that holds every phrase of ``phrases`` and few others; made by tasks, and as large for any number of them."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column("phrase"), " ")
            coded = words.flatten().dictionary_encode()
            of_word = _hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
            hashes = _hashes(batch.column("lang"))
            starts, lengths = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py(), pc.list_value_length(words).to_numpy(zero_copy_only=False)
            for i in range(int(lengths.max(initial=0))):
                longer = lengths > i
                hashes[longer] = _joined(hashes[longer], of_word[starts[longer] + i])
            at = _bit(hashes)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((at & np.uint64(63)).astype(np.int32))], ["cell", "bit"])

    spark = phrases.sparkSession
    cells = phrases.select("lang", "phrase").mapInArrow(places, "cell bigint, bit int").groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bits = np.zeros(1 << SET_BITS - 6, np.uint64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(bits)


def count_phrases(docs: DataFrame, wanted: dict[int, tuple], least: int) -> DataFrame:
    """``lang, phrase, n`` of the phrases that occur at least ``least`` times, repeats that overlap included.

    ``wanted`` names for each number of words two sets: all pairs of neighbouring words (for two words: both words) must be in
    the first, and the phrase without its last or without its first word in the second, if there is one.  Single words need
    neither; with them comes a row for each language whose phrase is null and whose ``n`` counts all words.
    """

    def of_part(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        codes, words, pieces = _words(texts)
        own = _hashes(words)[codes] if max(wanted) > 1 else None
        # hashes[m][i]: the phrase of m words from word i on
        hashes = [np.full(len(codes), _hashes(pa.array([lang]))[0])]
        for m in range(1, max(wanted)):
            hashes.append(_joined(hashes[-1][: len(codes) - m + 1], own[m - 1 :]))
        for length, (frequent, grown) in wanted.items():
            places = len(codes) - length + 1
            if places <= 0:
                continue
            if length == 1:
                n = np.bincount(codes, minlength=len(words))
                phrases, n = pa.concat_arrays([words, pa.array([None], words.type)]), np.append(n, len(codes))
            else:
                kept = pieces[:places] == pieces[length - 1 :]
                short = 1 if length == 2 else 2
                known = _in(frequent.value, hashes[short])
                for i in range(length - short + 1):
                    kept &= known[i : i + places]
                at = np.flatnonzero(kept)
                if grown is not None:
                    parts = hashes[length - 1]
                    at = at[_in(grown.value, parts[at]) | _in(grown.value, parts[at + 1])]
                phrases, n = _distinct([codes[at + i] for i in range(length)], words)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(n)], ["lang", "phrase", "n"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for part in text_slices(batch.filter(pc.equal(batch.column("lang"), lang)), "text", SLICE_BYTES):
                    yield from of_part(lang, part.column("text"))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInArrow(of_batches, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | F.col("phrase").isNull())


def _distinct(columns: list[np.ndarray], words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different phrases among rows of word codes, as text, and how often each occurs."""
    code, numbers = columns[0], [columns[0]]
    for column in columns[1:]:
        if len(words) ** 2 > 1 << 62 or (len(numbers) > 1 and len(code) and int(code.max()) * len(words) > 1 << 62):
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(words) + column
        numbers.append(column)
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    return pc.binary_join_element_wise(*[words.take(pa.array(c[first])) for c in numbers], " "), n


def _start(words: int) -> Column:
    """The first words of a phrase; counted from the end if negative, its last words."""
    return F.substring_index("phrase", " ", words)


def _score(a: Column, parts: Column) -> Column:
    """Millionths of 2a / (l + r), rounded down; exact however large the counts are."""
    doubled, parts = a.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(8,0)"), parts.cast("decimal(20,0)")
    return ((doubled - doubled % parts) / parts).cast("bigint")


def _with_count(phrases: DataFrame, part: Column, counts: DataFrame, name: str) -> DataFrame:
    """``phrases`` with how often a part of each occurs; null where that was not counted."""
    known = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("n").alias(name))
    return phrases.join(known, (F.col("lang") == F.col("_lang")) & (part == F.col("_part")), "left").drop("_lang", "_part")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the ``top`` phrases of each language; ``n`` counts the language's words.

    Phrases occur at least ``least`` times.  One that a longer phrase holds goes if the longer one occurs at least 80% as often.
    Equal scores are ordered by ``a``, then by the phrase.  ``docs`` needs the columns ``lang`` and ``text``.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "phrases")
    words = _written(count_phrases(docs, {1: (None, None)}, least), f"{path}/1")
    singles = words.where("phrase is not null")
    pairs = _written(count_phrases(docs, {2: (_phrase_set(singles), None)}, least), f"{path}/2")
    pairs = _written(_with_count(_with_count(pairs, _start(1), singles, "l"), _start(-1), singles, "r"), f"{path}/2-parts")
    known_pairs = _phrase_set(pairs)
    # The score that the last reported phrase is taken to reach: that of a pair well below the place of the last one.
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
    scored = pairs.select("lang", _score(F.col("n"), F.col("l") + F.col("r")).alias("score"))
    reached = scored.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= 2 * top)
    goals = {row["lang"]: row["goal"] if row["found"] == 2 * top else 0 for row in reached.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("goal")).collect()}
    attempt = 0
    while True:
        attempt += 1
        found = _grown(docs, singles, pairs, known_pairs, goals, least, f"{path}/{attempt}-grown")
        best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        result = _written(ranked, f"{path}/{attempt}-best")
        last = {row["lang"]: row for row in result.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("score")).collect()}
        open_ = {lang: last.get(lang) for lang, goal in goals.items() if goal > 0 and (lang not in last or last[lang]["found"] < top or last[lang]["score"] < goal)}
        if not open_:
            break
        goals |= {lang: row["score"] // 2 if row and row["found"] == top else 0 for lang, row in open_.items()}
    n = words.where("phrase is null").select("lang", F.col("n").alias("n"))
    return result.join(n, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _grown(docs: DataFrame, singles: DataFrame, pairs: DataFrame, known_pairs, goals: dict[str, int], least: int, path: str) -> DataFrame:
    """All phrases that score at least their language's goal and that no longer phrase replaces, with ``a, l, r, score``; lower ones may be missing or stay."""
    goal = F.create_map(*[F.lit(x) for item in goals.items() for x in item])[F.col("lang")] if goals else F.lit(0)
    bound = lambda *starts: F.least(*[_score(F.col("n"), F.col(s) + F.col("n")) for s in starts]) if len(starts) > 1 else _score(F.col("n"), F.col(starts[0]) + F.col("n"))
    growing = pairs.where(bound("l") >= goal)
    triples = _written(count_phrases(docs, {3: (known_pairs, _phrase_set(growing))}, least), f"{path}-3")
    bounded = _with_count(_with_count(triples, _start(1), singles, "first"), _start(2), pairs, "two")
    promising = _written(bounded.where(bound("first", "two") >= goal).select("lang", "phrase"), f"{path}-3-growing")
    # Scores of four words need the counts of their last three, which may start with a pair that was not grown.
    rests = promising.select("lang", _start(-2).alias("phrase")).distinct()
    longer = _written(count_phrases(docs, {4: (known_pairs, _phrase_set(promising)), 3: (known_pairs, _phrase_set(rests))}, least), f"{path}-4")
    counts = singles.unionByName(pairs.select("lang", "phrase", "n")).unionByName(triples).unionByName(longer).distinct()
    counts = _written(counts.withColumn("length", F.size(F.split("phrase", " "))), f"{path}-counts")

    phrases = counts.where("length > 1")
    cuts = phrases.select("lang", "phrase", "n", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = _with_count(cuts, F.expr("substring_index(phrase, ' ', cut)"), counts, "l")
    cuts = _with_count(cuts, F.expr("substring_index(phrase, ' ', cut - length)"), counts, "r")
    # A part that was not counted belongs to a phrase below the goal.
    weakest = F.min(F.struct(_score(F.col("n"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "n").agg(weakest, F.bool_and(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("known")).where("known")
    part = F.explode(F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase")
    holders = phrases.where("length > 2").select("lang", part, "n").groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    # 100 * held >= 80 * n
    kept = scored.join(holders, ["lang", "phrase"], "left").where(F.col("held").isNull() | (F.col("held") * 5 < F.col("n") * 4))
    return kept.select("lang", "phrase", F.col("n").alias("a"), "weakest.l", "weakest.r", "weakest.score")
