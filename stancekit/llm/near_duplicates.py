"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Every whole text becomes its five-word shingles, weighted by how often it has
each (TF) and by how few documents have it (IDF).  For IDF, a group of copies or
near copies counts as one document, so its size takes no weight from its own
content; such groups are known by signatures that only TF weighs.  Improved consistent weighted
sampling draws a signature, so that two texts agree in a sample with the
probability of their similarity.  Texts that agree in a band of samples are
gathered, those whose whole signatures resemble another one there are compared
exactly, and those at least ``threshold`` alike are linked; linked texts form a
class, over any number of links.

The more texts there are, the more of them agree in a band by chance.  Whole
signatures tell these apart, so that their shingles stay where they are.

How groups of any size are handled: texts with the same words count once.  In
each band, the texts that agree gather around the first of them, and all that
gather around one text are compared in blocks of bounded size.  Of a group with
several blocks, texts not linked to the first one are then compared with every
block, so that no link between different texts is lost.

A null text has no words; texts without words are copies of each other.  Words
are what white space separates, in lower case; a text under five words is one
shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.bounded import broadcast_if_small, free_name
from stancekit.llm.encoding import text_slices
from stancekit.llm.shingles import powers, shingle_hashes, weighted_shingles, word_hashes
from stancekit.llm.worker_memory import keep_only, remembered
from stancekit.session import work_dir

BANDS, ROWS = 20, 4
#: Document frequencies are counted in so many cells, which bounds their size whatever the corpus holds.
CELLS = 1 << 18
#: Shingles in at most this share of documents have weight 1; the weight falls to ``LEAST_WEIGHT`` for one in all.
COMMON_SHARE, LEAST_WEIGHT = 0.01, 0.5
#: Shingles in one block of a group that is compared at once.
BLOCK_SHINGLES = 1_000_000
#: Rows of up to three numbers each that may be sent to every executor; beyond that the texts are shuffled to them.
BROADCAST_PLACES = 1_000_000
#: Standard deviations by which the samples that two texts share may fall short of ``threshold`` before they are not compared.
MARGIN = 6
_VARIATES = 1 << 15
_SLICE = 1 << 20


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task have a shingle in each cell."""
    count = np.zeros(CELLS, np.int64)
    for batch in batches:
        for shingles in batch.column("shingles"):
            count[np.unique(np.frombuffer(shingles.as_buffer(), np.uint32) % CELLS)] += 1
    found = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count[found])], ["cell", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The weight of each cell, from how many of all ``texts`` (column shingles), one for each group of copies, have a shingle there.

    The weights stay between ``LEAST_WEIGHT`` and 1 and fall only for what several texts and over ``COMMON_SHARE`` of
    all have.
    """
    total = texts.count()
    counts = texts.select("shingles").mapInArrow(_frequencies, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    weights = np.ones(CELLS, np.float32)
    for row in counts.where(F.col("n") > max(1, COMMON_SHARE * total)).collect():  # at most CELLS rows
        weights[row.cell] = LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.log(total / row.n) / -np.log(COMMON_SHARE)
    return weights


@remembered(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """For consistent weighted sampling: r, beta and log(c), and the logarithm of a for weight 1."""
    rng = np.random.default_rng(20_11)
    shape = (_VARIATES, BANDS * ROWS)
    r, c = (rng.gamma(2, 1, shape).astype(np.float32) for _ in range(2))
    beta, log_c = rng.random(shape, np.float32), np.log(c)
    return r, beta, log_c, log_c + r * beta - r


def signatures(values: np.ndarray, weights: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Samples of each text as 32-bit values: of its shingles, the least a, which tells shingle and quantised weight."""
    r, beta, log_c, plain = _variates()
    least = np.full((len(ends), BANDS * ROWS), np.inf, np.float32)
    start, step = 0, 1 << 14
    while start < len(values):
        stop = min(start + step, len(values))
        row = values[start:stop] % _VARIATES
        a = plain[row]
        odd = np.flatnonzero(weights[start:stop] != 1)
        if len(odd):
            own, log_w = row[odd], np.log(weights[start:stop][odd])[:, None]
            t = np.floor(log_w / r[own] + beta[own])
            a[odd] = log_c[own] - r[own] * (t - beta[own]) - r[own]
        first = np.searchsorted(ends, start, side="right")
        last = np.searchsorted(ends, stop - 1, side="right")
        texts = np.arange(first, last + 1)
        texts = texts[np.diff(ends[first : last + 1], prepend=ends[first - 1] if first else 0) > 0]
        begins = np.maximum(np.concatenate(([0], ends))[texts], start) - start
        least[texts] = np.minimum(least[texts], np.minimum.reduceat(a, begins, axis=0))
        start = stop
    return least.view(np.uint32)


def _bands(values: np.ndarray, weights: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """For each text, a key of each band of its signature, and the signature with one byte for each sample."""
    samples = np.ascontiguousarray(signatures(values, weights, ends))
    keys = [xxhash.xxh3_64_intdigest(x.tobytes(), i % BANDS) - (1 << 63) for i, x in enumerate(samples.reshape(-1, ROWS))]
    bands = pa.ListArray.from_arrays(pa.array(np.arange(len(ends) + 1, dtype=np.int32) * BANDS), pa.array(keys, pa.int64()))
    short = (samples * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    return bands, pa.array([x.tobytes() for x in short], pa.binary())


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles with how often it has them, and its bands by these numbers alone."""
    keep_only(powers, _variates)
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE):
            words, ends = word_hashes(part.column("text"))
            values, text, times = weighted_shingles(*shingle_hashes(words, ends))
            times = times.astype(np.float32)
            cuts = np.cumsum(np.bincount(text, minlength=len(ends)))
            starts, begins = np.concatenate(([0], ends[:-1])).tolist(), np.concatenate(([0], cuts[:-1])).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    pa.array([xxhash.xxh3_128_digest(words[a:b].tobytes()) for a, b in zip(starts, ends.tolist())], pa.binary()),
                    *_bands(values, times, cuts),
                    pa.array(np.diff(cuts, prepend=0)),
                    pa.array([values[a:b].tobytes() for a, b in zip(begins, cuts.tolist())], pa.binary()),
                    pa.array([times[a:b].tobytes() for a, b in zip(begins, cuts.tolist())], pa.binary()),
                ],
                ["key", "words", "bands", "samples", "size", "shingles", "times"],
            )


def _weighted(idf: np.ndarray):
    """Bands and samples of texts (with node, size, shingles, times) by their full weights; those without common shingles keep theirs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_only(_variates)
        for batch in batches:
            common = [bool((idf[np.frombuffer(x.as_buffer(), np.uint32) % CELLS] != 1).any()) for x in batch.column("shingles")]
            kept = batch.filter(pa.array([not x for x in common], pa.bool_()))
            yield kept.select(["node", "size", "bands", "samples"])
            for part in text_slices(batch.filter(pa.array(common, pa.bool_())), "shingles", _SLICE):
                values = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in part.column("shingles")])
                times = np.concatenate([np.frombuffer(x.as_buffer(), np.float32) for x in part.column("times")])
                signed = _bands(values, times * idf[values % CELLS], np.cumsum(part.column("size").to_numpy()))
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("size"), *signed], ["node", "size", "bands", "samples"])

    return rows


def _gathered(texts: DataFrame) -> DataFrame:
    """Texts (node, size, bands) that agree with a lower one: the lowest of each band as hub, node, size and shared bands."""
    banded = texts.select("node", "size", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return banded.join(hubs, "band").where("node <> hub").groupBy("hub", "node", "size").agg(F.count("*").alias("shared")).checkpoint()


def components(shingles: list[np.ndarray], weights: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each text, the first one that it is linked to, over any number of texts at least ``threshold`` alike."""
    n = len(shingles)
    root = np.arange(n)
    values, heavy = np.concatenate(shingles), np.concatenate(weights)
    sizes = np.array([len(x) for x in shingles])
    total = np.array([w.sum(dtype=np.float64) for w in weights])
    begins = np.cumsum(sizes) - sizes
    rest, frontier = np.arange(1, n), [0]
    while len(rest):
        if not frontier:
            frontier, rest = [int(rest[0])], rest[1:]
            continue
        one = frontier.pop()
        # The shingles of all texts that are not linked yet, looked up in those of this one.
        at = np.repeat(begins[rest] - np.cumsum(sizes[rest]) + sizes[rest], sizes[rest]) + np.arange(sizes[rest].sum())
        found = np.minimum(np.searchsorted(shingles[one], values[at]), sizes[one] - 1)
        same = np.where(shingles[one][found] == values[at], np.minimum(weights[one][found], heavy[at]), 0)
        shared = np.add.reduceat(same, np.cumsum(sizes[rest]) - sizes[rest], dtype=np.float64)
        alike = shared >= threshold * (total[rest] + total[one] - shared)
        root[rest[alike]] = root[one]
        frontier += rest[alike].tolist()
        rest = rest[~alike]
    return root


def resembling(samples: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each signature (a row) may belong to a text that is at least ``threshold`` like that of another row."""
    n = samples.shape[1]
    least = n * threshold - MARGIN * np.sqrt(n * threshold * (1 - threshold))
    found = np.zeros(len(samples), bool)
    for i in range(len(samples)):
        if not found[i]:
            alike = np.count_nonzero(samples == samples[i], axis=1) >= least
            if np.count_nonzero(alike) > 1:  # not only itself
                found |= alike
    return found


def _likely(members: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """Those of ``members`` (columns hub, block, node) whose samples in ``signed`` resemble others of their block."""

    def rows(table: pa.Table) -> pa.Table:
        samples = np.frombuffer(b"".join(table.column("samples").to_pylist()), np.uint8).reshape(table.num_rows, -1)
        return table.select(["hub", "block", "node"]).filter(pa.array(resembling(samples, threshold)))

    placed = members.join(signed.select("node", "samples"), "node").select("hub", "block", "node", "samples")
    return placed.groupBy("hub", "block").applyInArrow(rows, "hub long, block int, node long").checkpoint()


def _linked(members: DataFrame, vectors: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Links (node, root) within each block of ``members`` (columns hub, block, node), which come from a checkpoint."""

    def rows(table: pa.Table) -> pa.Table:
        keep_only()
        table = table.sort_by("node").combine_chunks()
        node = table.column("node").to_numpy()
        shingles = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("shingles")]
        weights = [np.frombuffer(x.as_buffer(), np.float32) * idf[s % CELLS] for x, s in zip(table.column("times"), shingles)]
        root = components(shingles, weights, threshold)
        return pa.table({"hub": table.column("hub"), "node": node, "root": node[root]})

    # Only the shingles that are compared leave their place.
    placed = vectors.join(broadcast_if_small(members, BROADCAST_PLACES), "node")
    return placed.groupBy("hub", "block").applyInArrow(rows, "hub long, node long, root long")


def lowest_connected(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """For each node of ``links`` (columns node, root) the lowest node that it is connected to, in column root.

    Alternates between linking each node's higher and lower neighbours to its lowest one, which needs a number of
    rounds that grows with the logarithm of the longest chain.
    """
    links = links.where("node <> root").select(F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")).distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        higher = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = higher.groupBy("a").agg(F.min("b").alias("low"))
        lower = higher.join(low, "a")
        links = lower.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
    raise RuntimeError(f"links are not resolved after {max_rounds} rounds")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of ``docs``: its ``key``, ``class_id`` and ``is_first``.

    ``class_id`` is the key of one document of the class, the only one with ``is_first``; keys should be unique.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "near-duplicates")
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {chosen.dtypes[0][1]}, words binary, bands array<long>, samples binary, size long, shingles binary, times binary"
    signed = chosen.mapInArrow(_signed, schema)
    signed.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")

    # One node stands for all texts with the same words.
    nodes = signed.groupBy("words").agg(F.min("row").alias("node")).checkpoint()
    chosen_nodes, texts = nodes.select("node"), signed.where("size > 0").withColumnRenamed("row", "node")
    gathered = _gathered(texts.join(chosen_nodes, "node", "left_semi"))
    # Unlike texts may share one band by chance; near copies share several with the first of their group.
    copies = gathered.where("shared > 1").select("node").distinct()
    counted = chosen_nodes.join(copies, "node", "left_anti")
    left_out = texts.select("node").join(counted, "node", "left_anti").checkpoint()
    idf = inverse_frequencies(texts.join(broadcast_if_small(left_out, BROADCAST_PLACES), "node", "left_anti"))
    if (idf != 1).any():
        # Bands are drawn where the shingles are stored, so that only the bands are joined.
        weighted = texts.select("node", "size", "bands", "samples", "shingles", "times")
        texts = weighted.mapInArrow(_weighted(idf), "node long, size long, bands array<long>, samples binary").checkpoint()
        gathered = _gathered(texts.join(chosen_nodes, "node", "left_semi"))

    blocks = gathered.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = gathered.join(blocks, "hub").select("hub", "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    hub_rows = blocks.select("hub", F.col("hub").alias("node"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    members = placed.unionAll(hub_rows).checkpoint()
    vectors = signed.select(F.col("row").alias("node"), "shingles", "times")
    links = _linked(_likely(members, texts, threshold), vectors, idf, threshold).checkpoint()

    split = members.where("blocks > 1")
    if not split.isEmpty():
        # The hub is in each of its blocks and the lowest node there; what it reached needs no other comparison.
        reached = links.where("root = hub").select("hub", "node")
        apart = split.where("node <> hub").join(reached, ["hub", "node"], "left_anti")
        everywhere = apart.select("hub", "node", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        concerned = split.join(apart.select("hub").distinct(), "hub", "left_semi").select("hub", "node", "block")
        again = concerned.unionAll(everywhere).distinct().checkpoint()
        links = links.unionAll(_linked(_likely(again, texts, threshold), vectors, idf, threshold))

    roots = nodes.join(lowest_connected(links.select("node", "root")), "node", "left").select("words", F.coalesce("root", "node").alias("root"))
    names = signed.select(F.col("row").alias("root"), F.col("key").alias("class_id"))
    classes = roots.join(names, "root")
    return signed.select(F.col("key").alias(key), "words", "row").join(classes, "words").select(key, "class_id", (F.col("row") == F.col("root")).alias("is_first"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near-duplicates.

    Rows are told apart by their place, so ``docs`` must come from files or a checkpoint, which give the same rows in
    the same partitions whenever they are read.
    """
    place = free_name(docs, "place_in_table")
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    others = near_duplicates(placed, threshold, place, text).where("not is_first").select(place).checkpoint()
    # Without a shuffle the texts stay where they are.
    return placed.join(broadcast_if_small(others, BROADCAST_PLACES), place, "left_anti").drop(place)
