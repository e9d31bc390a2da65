"""Benchmark items that training documents contain, in DataFrame operations only.

Items are short and documents may be very long, so whole texts have no useful
similarity.  Items are therefore partitioned by size, and each partition says
how long a run of shingles must survive in any document that contains its items
to the ``threshold``.  Documents and items are both seen through all windows of
that length, and each window is known by its MinHash, the least hash of its
shingles.  A document and an item that share a run share the MinHash of its
windows, so no contained item is missed.  What shares one is then verified by
the exact share of the item's five-word shingles that the document has.

White space separates words and case does not count.  Null texts and items under
five words hold no shingle and match nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.llm.bounded import broadcast_if_small, free_name
from stancekit.session import checkpoint_root

WIDTH = 5
#: Window lengths of the size partitions; an item belongs to the longest that it surely shares.
WINDOWS = (1, 2, 4, 8, 16)


def _combined(values: DataFrame, column: str, other: str, distance: int, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """``column`` merged, value by value, with the value of ``other`` that stands ``distance`` places further on."""
    ahead = F.slice(other, F.lit(distance + 1), F.greatest(F.size(other) - distance, F.lit(0)))
    return values.withColumn(column, F.zip_with(column, ahead, merge))


def _shingled(texts: DataFrame) -> DataFrame:
    """``texts`` (key, text) with an array of shingle hashes in place of the text, without those that have none."""
    words = F.filter(F.split(F.lower("text"), "[ \t\n\u000b\f\r]+"), lambda w: w != "")
    hashes = texts.select("key", F.transform(words, lambda w: F.xxhash64(w)).alias("words")).where(F.size("words") >= WIDTH)
    runs = hashes.withColumn("shingles", F.col("words"))
    # Runs of two, four and then five words.
    runs = _combined(runs, "shingles", "shingles", 1, lambda a, b: F.xxhash64(a, b))
    runs = _combined(runs, "shingles", "shingles", 2, lambda a, b: F.xxhash64(a, b))
    runs = _combined(runs, "shingles", "words", 4, lambda a, b: F.xxhash64(a, b))
    return runs.select("key", F.slice("shingles", F.lit(1), F.size("words") - (WIDTH - 1)).alias("shingles"))


def _window_minima(shingles: DataFrame, window: int) -> DataFrame:
    """The array ``shingles`` replaced by the MinHash of each window of ``window`` values, a power of two."""
    reach = 1
    while reach < window:
        shingles = _combined(shingles, "shingles", "shingles", reach, lambda a, b: F.least(a, b))
        reach *= 2
    return shingles


def _surviving_run(size: Column, threshold: float) -> Column:
    """The longest run of shingles that is sure to survive if a text keeps ``threshold`` of an item's shingles.

    An edit inside the item destroys ``WIDTH`` shingles, or one less if it only inserts words, so the rest lies in few
    runs.  The tolerance keeps whole numbers from being rounded to the wrong side.
    """
    edits = F.floor((1 - threshold) * size / (WIDTH - 1) + 1e-6)
    return F.ceil(threshold * size / (edits + 1) - 1e-6)


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Each pair of a document and an item of which it has at least ``threshold``: ``key``, ``item`` and ``containment``.

    Rows of ``docs`` or ``items`` with the same key count as one, with their highest containment.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = _shingled(items.select(F.col(item).alias("key"), F.col(text).alias("text")))
    wanted = wanted.select("key", F.array_distinct("shingles").alias("wanted"), "shingles")
    run = _surviving_run(F.size("wanted"), threshold)
    window = F.array_max(F.filter(F.array(*map(F.lit, WINDOWS)), lambda w: w <= F.greatest(run, F.lit(1))))
    wanted = wanted.withColumn("window", window).checkpoint()
    parts = sorted(row.window for row in wanted.select("window").distinct().collect())  # at most one for each of WINDOWS
    least = None
    for window in parts:
        own = _window_minima(wanted.where(F.col("window") == window), window)
        own = own.select(F.col("key").alias("item"), F.explode(F.array_distinct("shingles")).alias("least"))
        least = own if least is None else least.unionAll(own)
    if least is None:
        return docs.select(F.col("key").alias(key)).join(items.select(item), F.lit(False)).select(key, item, F.lit(0.0).alias("containment"))
    # The least value of a long window is that of a short one inside it, so documents are cut once, for the shortest.
    seen = _window_minima(_shingled(docs), parts[0]).select("key", F.explode(F.array_distinct("shingles")).alias("least"))
    pairs = seen.join(broadcast_if_small(least.distinct().checkpoint()), "least").select("key", "item").distinct().checkpoint()
    suspects = broadcast_if_small(pairs.select(F.col("key").alias("suspect")).distinct())
    held = _shingled(docs.join(suspects, F.col("key").eqNullSafe(F.col("suspect")), "left_semi"))
    checked = held.join(broadcast_if_small(pairs.withColumnRenamed("key", "suspect")), F.col("key").eqNullSafe(F.col("suspect")))
    checked = checked.join(broadcast_if_small(wanted.select(F.col("key").alias("own"), "wanted"), 10_000), F.col("item").eqNullSafe(F.col("own")))
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    checked = checked.select(F.col("key").alias(key), F.col("item").alias(item), share.alias("containment"))
    return checked.where(F.col("containment") >= threshold).groupBy(key, item).agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without those that contain an item; rows with the same key go together."""
    other = free_name(docs, "found")
    found = contained_items(docs, items, threshold, key, item, text).select(F.col(key).alias(other)).distinct().checkpoint()
    return docs.join(broadcast_if_small(found), F.col(key).eqNullSafe(F.col(other)), "left_anti")
