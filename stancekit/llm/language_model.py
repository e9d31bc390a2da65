"""Log-probabilities of whole documents under a recurrent network that the corpus itself trains.

``count_words`` counts every word of the training documents.  ``fit`` passes
over all of them: each task trains the network on its own documents and the
tasks' weights are averaged, first over an eighth of the documents and then,
from there on, over the rest.  ``score`` reads whole documents with the state
carried from their first word to their last.

The network tells the most frequent words apart.  Another word has the
probability that a rare word comes next, times its smoothed share of all rare
words.  Words are what white space separates, with A-Z as a-z, and each text is
closed by one end token; a null text has only that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.llm.encoding import text_slices
from stancekit.llm.recurrent import END, RARE, Network, Weights, initial
from stancekit.llm.shingles import word_hashes
from stancekit.session import work_dir

#: Words that the network tells apart.
VOCABULARY = 4094
#: The most frequent words, whose counts every task holds (4 MB); counts of the others are joined.
LISTED_WORDS = 1 << 18
#: Bytes of text that a task reads at once, and words that it counts at once.
SLICE_BYTES, COUNTED_WORDS = 8 << 20, 4_000_000
_BLOCK = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """The weights, the listed words (ascending hashes) with counts and outcomes, and totals over the training documents."""

    weights: Weights
    words: np.ndarray
    counts: np.ndarray
    outcomes: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        words, n = np.unique_counts(np.sort(np.concatenate(held)))
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    for batch in batches:
        for part in text_slices(batch, "text"):
            held.append(word_hashes(part.column("text"))[0].view(np.int64))
            if sum(map(len, held)) > COUNTED_WORDS:
                yield counted()
                held = []
    if held:
        yield counted()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word, known by a 64-bit hash, occurs in all ``docs``."""
    return docs.select(F.col(text).alias("text")).mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _outcomes(words: np.ndarray, ends: np.ndarray, listed: np.ndarray, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as outcomes of the network, each closed by END."""
    at = np.minimum(np.searchsorted(listed, words), max(len(listed) - 1, 0))
    found = np.where(listed[at] == words, coded[at], RARE) if len(listed) else np.full(len(words), RARE)
    return np.insert(found, ends, END), ends + np.arange(1, len(ends) + 1)


def _trained(weights: Weights, words: np.ndarray, outcomes: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, tokens = Network(weights), 0
        for part in _joined(batches):
            own, ends = word_hashes(part.column("text"))
            own, ends = _outcomes(own.view(np.int64), ends, words, outcomes)
            network.run(own, ends, learn=True)
            tokens += len(own)
        if tokens:
            flat = np.concatenate([network.weights[k].ravel() for k in sorted(weights)])
            parts = [flat[i : i + _BLOCK].tobytes() for i in range(0, len(flat), _BLOCK)]
            salt = TaskContext.get().partitionId() % 64
            yield pa.RecordBatch.from_pydict({"block": list(range(len(parts))), "salt": [salt] * len(parts), "tokens": [tokens] * len(parts), "part": parts}, _PARTS)

    return rows


_PARTS = pa.schema([("block", pa.int64()), ("salt", pa.int64()), ("tokens", pa.int64()), ("part", pa.binary())])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold ``SLICE_BYTES``, so that many texts go through the network side by side."""
    held, size = [], 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            held.append(part)
            size += part.column("text").nbytes
            if size >= SLICE_BYTES:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if sum(part.num_rows for part in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _mean(table: pa.Table) -> pa.Table:
    """The mean of one block of weights, each weighted by the tokens that it was trained on."""
    tokens = table.column("tokens").to_numpy()
    total = sum(np.frombuffer(x.as_buffer(), np.float32) * np.float64(n) for x, n in zip(table.column("part"), tokens)) / tokens.sum()
    row = {"block": table.column("block")[:1].to_pylist(), "salt": [0], "tokens": [int(tokens.sum())], "part": [total.astype(np.float32).tobytes()]}
    return pa.Table.from_pydict(row, _PARTS)


def _averaged(docs: DataFrame, weights: Weights, words: np.ndarray, outcomes: np.ndarray) -> Weights:
    """The mean of the weights that each task arrives at; the driver only sees the mean."""
    schema = "block long, salt long, tokens long, part binary"
    parts = docs.mapInArrow(_trained(weights, words, outcomes), schema)
    means = parts.groupBy("block", "salt").applyInArrow(_mean, schema).groupBy("block").applyInArrow(_mean, schema)
    found = [bytes(row.part) for row in means.orderBy("block").collect()]
    if not found:
        return weights
    flat, result = np.frombuffer(b"".join(found), np.float32), {}
    for name in sorted(weights):
        result[name] = flat[: weights[name].size].reshape(weights[name].shape)
        flat = flat[weights[name].size :]
    return result


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most ``LISTED_WORDS`` and without sorting them: all whose counts reach a common bound.

    Words are tallied by the size of their counts in steps of one percent, so the driver sees a few thousand numbers.
    """
    size = F.floor(F.log("n") * 100)
    listed, bound = 0, None
    for step, words in sorted(counts.groupBy(size).count().collect(), reverse=True):
        listed += words
        if listed > LISTED_WORDS:
            break
        bound = step
    return counts.where(F.lit(False) if bound is None else size >= bound)


def fit(docs: DataFrame, counts: DataFrame, key: str = "doc_id", text: str = "text") -> LanguageModel:
    """Learn from all ``docs``, of which ``counts`` (from files or a checkpoint) are the words."""
    texts, total = docs.count(), counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, n = top.word.to_numpy(np.int64), top.n.to_numpy(np.int64)
    known = min(VOCABULARY, len(words))
    outcomes = np.where(np.arange(len(words)) < known, np.arange(len(words)) + 2, RARE)
    rare = int(total[0] - n[:known].sum())
    weights = initial(np.concatenate(([rare, texts], n[:known])))
    order = np.argsort(words)
    short = np.argsort(words[:known])
    chosen = docs.select(F.col(text).alias("text"), (F.pmod(F.xxhash64(key), F.lit(8)) == 0).alias("early"))
    for early in (True, False):
        weights = _averaged(chosen.where(F.col("early") == early).select("text"), weights, words[:known][short], outcomes[:known][short])
    return LanguageModel(weights, words[order], n[order], outcomes[order], int(total[0]) + texts, total[1] + bool(texts), rare, total[1] - known)


def _scored(model: LanguageModel, texts: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(model.weights)
        end, shares = np.log10(texts + 1), np.log10(model.counts + 1.0)
        for part in _joined(batches):
            words, ends = word_hashes(part.column("text"))
            words, size = words.view(np.int64), len(model.words)
            at = np.minimum(np.searchsorted(model.words, words), max(size - 1, 0))
            listed = model.words[at] == words if size else np.zeros(len(words), bool)
            outcome = np.where(listed, model.outcomes[at], RARE) if size else np.full(len(words), RARE)
            share = np.where(listed, shares[at], 0) if size else np.zeros(len(words))
            sums = lambda values: np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[np.concatenate(([0], ends))])
            chance = network.run(np.insert(outcome, ends, END), ends + np.arange(1, len(ends) + 1)) / np.log(10)
            other = np.concatenate(([0], np.cumsum(~listed)))[np.concatenate(([0], ends))].astype(np.int32)
            columns = {
                "key": part.column("key"),
                "n_tokens": pa.array(np.diff(ends, prepend=0) + 1),
                "n_listed": pa.array(sums(listed).astype(np.int64) + int(texts > 0)),
                "listed_share": pa.array(sums(share) + end),
                "n_rare": pa.array(sums(outcome == RARE).astype(np.int64)),
                "rare_share": pa.array(sums(np.where(outcome == RARE, share, 0))),
                "chance": pa.array(chance),
                "unlisted": pa.ListArray.from_arrays(pa.array(other), pa.array(words[~listed])),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame, training_texts: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of ``docs``: ``key``, n_tokens, n_known (tokens seen in training), base_score and score.

    ``base_score`` is the text's log10 probability under smoothed counts alone.  ``score`` gives the network and those counts
    an even chance of having written the text, so where little was there to learn from it falls at most 0.302 behind.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "language-model")
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {chosen.dtypes[0][1]}, n_tokens long, n_listed long, listed_share double, n_rare long, rare_share double, chance double, unlisted array<long>"
    chosen.mapInArrow(_scored(model, training_texts), schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    other = scored.select("row", F.explode("unlisted").alias("word")).join(counts, "word")
    other = other.groupBy("row").agg(F.count("*").alias("n_other"), F.sum(F.log10(F.col("n") + 1)).alias("other_share"))
    joined = scored.drop("unlisted").join(other, "row", "left")
    more: Column = F.coalesce("other_share", F.lit(0.0))
    plain = F.col("listed_share") + more - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))
    network = F.col("chance") + F.col("rare_share") + more - F.col("n_rare") * float(np.log10(model.rare_tokens + model.rare_distinct + 1))
    # log10 of the mean of both probabilities, which themselves are too small for a double.
    mean = F.greatest(plain, network) + F.log10((1 + F.pow(F.lit(10.0), -F.abs(plain - network))) / 2)
    return joined.select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        plain.alias("base_score"),
        mean.alias("score"),
    )
