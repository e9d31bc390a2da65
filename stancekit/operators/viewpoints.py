"""Where note authors and noted posts stand, learnt only from who calls which post misleading.

What a judgement says beyond how often its post and its author's posts are called
misleading anyway is explained by one number for each author and each post: authors
tend to call posts misleading whose number has the opposite sign.  The numbers are the
leading factor of the table of judgements, found by multiplying a few starting vectors
with it again and again.  Each round joins and sums the judgements in Spark and keeps
one short row per post; only sums over all posts reach the driver.  The judgements stay
where they are over all rounds: one copy is dealt out by author and one by post, with
numbers for the long names of authors, so that only sums move.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.operators.notes import distinct_notes
from stancekit.operators.trajectories import AUTHOR
from stancekit.schemas import MISLEADING, NOT_MISLEADING
from stancekit.session import work_dir

#: Starting vectors, and rounds of multiplying them; the leading factor stands out long before.
VECTORS, ROUNDS = 4, 10
#: Imagined neutral judgements of each author and post, so that few judgements give a viewpoint near 0.
NEUTRAL = 3.0


def judgements(notes: DataFrame) -> DataFrame:
    """``author, post, misleading`` (1 or 0): each author's latest judgement of each post."""
    judged = distinct_notes(notes.where(F.col("classification").isin(MISLEADING, NOT_MISLEADING)), [AUTHOR, "tweetId", "createdAtMillis", "classification"])
    latest = F.max(F.struct("createdAtMillis", "noteId", (F.col("classification") == MISLEADING).cast("double").alias("misleading")))
    return judged.groupBy(F.col(AUTHOR).alias("author"), F.col("tweetId").alias("post")).agg(latest.alias("latest")).select("author", "post", "latest.misleading")


def learn_viewpoints(judged: DataFrame, out_dir: str, held_out_share: float = 0.1) -> DataFrame:
    """``kind, id, judgements, viewpoint`` of each author and post, written to ``out_dir`` with the error on unseen judgements.

    Two sets of numbers are learnt at once: one from all judgements, which is returned, and one without a share of them.
    ``<out_dir>/error`` tells how far the second set's predictions of that share are off (root mean square), beside always
    guessing the mean.  Which side is positive is arbitrary but the same on each run.
    """
    spark = judged.sparkSession
    base = f"{out_dir.rstrip('/')}"
    # Whole judgements are held out by their hash, so that runs and partitionings agree.
    held_out = F.pmod(F.xxhash64("author", "post"), F.lit(10_000)) < held_out_share * 10_000
    judged.select("author", "post", "misleading", F.lit(1.0).alias("in_all"), F.when(held_out, 0.0).otherwise(1.0).alias("in_part")).write.parquet(f"{base}/judgements")
    judged = spark.read.parquet(f"{base}/judgements")
    judged.select(F.col("author").alias("name")).distinct().withColumn("author", F.monotonically_increasing_id()).write.parquet(f"{base}/authors")
    names_of_authors = spark.read.parquet(f"{base}/authors")
    numbered = judged.withColumnRenamed("author", "name").join(names_of_authors, "name", "left").drop("name")
    _residuals(numbered).write.parquet(f"{base}/residuals")
    rows = spark.read.parquet(f"{base}/residuals")

    names = {s: [f"{s}{i}" for i in range(VECTORS)] for s in ("all", "part")}
    every = [*names["all"], *names["part"]]
    # The same random signs start both sets.
    sign = lambda i: F.when(F.pmod(F.xxhash64("post", F.lit(i)), F.lit(2)) == 0, -1.0).otherwise(1.0)
    posts = rows.select("post").distinct().select("post", *[sign(i).alias(f"{s}{i}") for s in names for i in range(VECTORS)])
    work = work_dir(spark, "viewpoint-rounds")
    by_author, by_post = dealt_by(rows, "author"), dealt_by(rows, "post")
    for _ in range(ROUNDS):
        before, posts = posts, dealt_by(_sums(by_author, _sums(by_post, posts, "post", "author", names), "author", "post", names), "post")
        before.unpersist()
    _leading(posts, names).write.parquet(f"{work}/posts")
    posts.unpersist()
    posts = spark.read.parquet(f"{work}/posts")
    authors = _sums(by_post, posts, "post", "author", {s: [s] for s in names})
    authors.write.parquet(f"{work}/authors")
    authors = spark.read.parquet(f"{work}/authors")
    _error(by_post, authors, posts).write.parquet(f"{base}/error")

    # A positive product speaks for "misleading", so posts get the opposite sign.
    of_authors, of_posts = _scaled(by_author, authors, "author", 1.0), _scaled(by_post, posts, "post", -1.0)
    named = of_authors.join(names_of_authors, F.col("id") == F.col("author")).withColumn("id", F.col("name").cast("string")).drop("name", "author")
    named.unionByName(of_posts.withColumn("id", F.col("id").cast("string"))).write.parquet(f"{base}/viewpoints")
    by_author.unpersist()
    by_post.unpersist()
    return spark.read.parquet(f"{base}/viewpoints")


def dealt_by(rows: DataFrame, side: str) -> DataFrame:
    """``rows`` kept on the executors' disks so that joins and sums by ``side`` (author or post) find them in place."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(parts, side).sortWithinPartitions(side).persist(StorageLevel.DISK_ONLY)
    dealt.count()  # only rows that are stored are known to be in place
    return dealt


def _residuals(judged: DataFrame) -> DataFrame:
    """What each judgement says beyond the mean, its post's mean and its author's mean; once for each set it is in."""
    means = judged.agg(*[(F.sum(F.col("misleading") * F.col(f"in_{s}")) / F.greatest(F.sum(f"in_{s}"), F.lit(1.0))).alias(f"mean_{s}") for s in ("all", "part")])
    rows = judged.join(F.broadcast(means))  # a single row
    rows = rows.withColumns({f"rest_{s}": F.col("misleading") - F.col(f"mean_{s}") for s in ("all", "part")})
    for side in ("post", "author"):
        usual = [(F.sum(F.col(f"rest_{s}") * F.col(f"in_{s}")) / (F.sum(f"in_{s}") + 1)).alias(f"usual_{s}") for s in ("all", "part")]
        rows = rows.join(rows.groupBy(side).agg(*usual), side)
        rows = rows.withColumns({f"rest_{s}": F.col(f"rest_{s}") - F.col(f"usual_{s}") for s in ("all", "part")}).drop("usual_all", "usual_part")
    return rows.select("author", "post", "misleading", "mean_part", "in_all", "in_part", "rest_all", "rest_part")


def _sums(rows: DataFrame, numbers: DataFrame, known: str, wanted: str, names: dict[str, list[str]]) -> DataFrame:
    """For each ``wanted`` (author or post) the mean over its judgements of what is left times the other side's numbers."""
    sums = [
        (F.sum(F.col(f"rest_{s}") * F.col(f"in_{s}") * F.col(name)) / (F.sum(f"in_{s}") + NEUTRAL)).alias(name) for s, of_set in names.items() for name in of_set
    ]
    return rows.join(numbers, known).groupBy(wanted).agg(*sums)


def _leading(posts: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """One number per post and set: the direction in which its vectors agree most, with a mean square of 1."""
    products = {(a, b): F.sum(F.col(a) * F.col(b)) for of_set in names.values() for i, a in enumerate(of_set) for b in of_set[i:]}
    found = posts.agg(F.count("*"), *products.values()).first()
    sums, combined = dict(zip(products, found[1:])), {}
    for s, of_set in names.items():
        square = np.array([[sums.get((a, b), sums.get((b, a))) or 0.0 for b in of_set] for a in of_set])
        values, vectors = np.linalg.eigh(square)
        weights = vectors[:, -1] * np.sign(vectors[np.argmax(np.abs(vectors[:, -1])), -1])
        size = np.sqrt(values[-1] / max(found[0], 1)) if values[-1] > 0 else 1.0
        combined[s] = sum((F.col(name) * float(w / size) for name, w in zip(of_set, weights)), F.lit(0.0))
    return posts.select("post", *[expression.alias(s) for s, expression in combined.items()])


def _scaled(rows: DataFrame, numbers: DataFrame, kind: str, side: float) -> DataFrame:
    """Numbers brought between -1 and 1, most of them well inside."""
    size = numbers.agg(F.sqrt(F.avg(F.col("all") * F.col("all"))).alias("size"))
    viewpoint = F.coalesce(F.tanh(F.try_divide(F.col("all"), "size")) * side, F.lit(0.0))
    counted = rows.groupBy(kind).agg(F.count("*").alias("judgements"))
    return counted.join(numbers, kind).join(F.broadcast(size)).select(  # a single row
        F.lit(kind).alias("kind"), F.col(kind).alias("id"), "judgements", viewpoint.alias("viewpoint")
    )


def _error(rows: DataFrame, authors: DataFrame, posts: DataFrame) -> DataFrame:
    """Root mean square errors on the judgements held out, with the factor scaled to fit the others best."""
    factors = rows.join(authors.select("author", F.col("part").alias("a")), "author", "left").join(posts.select("post", F.col("part").alias("p")), "post", "left")
    product: Column = F.coalesce(F.col("a") * F.col("p"), F.lit(0.0))
    seen, unseen = F.col("in_part"), 1 - F.col("in_part")
    moments = factors.withColumn("x", product).agg(
        F.sum(unseen).cast("bigint").alias("judgements"),
        F.try_divide(F.sum(seen * F.col("x") * F.col("rest_part")), F.sum(seen * F.col("x") * F.col("x"))).alias("fit"),
        F.sum(unseen * F.col("rest_part") * F.col("rest_part")).alias("rr"),
        F.sum(unseen * F.col("rest_part") * F.col("x")).alias("rx"),
        F.sum(unseen * F.col("x") * F.col("x")).alias("xx"),
        F.sum(unseen * F.pow(F.col("misleading") - F.col("mean_part"), F.lit(2))).alias("mm"),
    )
    fit = F.coalesce("fit", F.lit(0.0))
    squares = F.greatest(F.col("rr") - 2 * fit * F.col("rx") + fit * fit * F.col("xx"), F.lit(0.0))
    root = lambda total: F.sqrt(F.try_divide(total, F.col("judgements")))
    return moments.select("judgements", root(squares).alias("error"), root(F.col("mm")).alias("error_of_mean"))
