"""How far scores could be chance: intervals from a bootstrap over posts.

A resample gives each post a weight, the number of times it is drawn.  Posts
with the same labels and predictions are alike for every score, so their
weights are drawn together, and the work after the first aggregation depends
on the number of different label patterns, not on the number of posts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stancekit.operators import evaluation as ev

#: More resamples than this move a 95% interval by a fraction of its width that no reader would notice.
RESAMPLES = 2000


def _weights(resamples: int):
    @pandas_udf("array<bigint>")
    def weights(seed: pd.Series, posts: pd.Series) -> pd.Series:
        """The number of posts itself, then how many of them each resample draws."""
        draws = (np.random.Generator(np.random.Philox(int(s) & (1 << 64) - 1)).poisson(n, resamples) for s, n in zip(seed, posts))
        return pd.Series([np.concatenate(([n], d)) for n, d in zip(posts, draws)])

    return weights


def score_intervals(pairs: DataFrame, by: Sequence[str], metrics: Sequence[str] = ("accuracy", "weighted_f1"), level: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """Per group and metric the ``value`` and the ``low`` and ``high`` end of its interval.

    ``pairs`` holds ``post_id``, ``truth`` and ``prediction``; all pairs of a post are drawn together.  Each post's weight is a
    Poisson number with mean 1, which for ratios such as these comes to the same as drawing as many posts as there are.  The
    numbers follow from the patterns themselves, so the same pairs give the same interval.
    """
    by = list(by)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    right = F.when(F.col("truth") == F.col("prediction"), one).otherwise(none)
    entry = lambda label, *numbers: F.struct(F.col(label).alias("label"), *[n.alias(c) for n, c in zip(numbers, ("tp", "support", "predicted"))])
    sides = F.array(entry("truth", right, one, none), entry("prediction", none, none, one))
    # A prediction that is nobody's label is wrong whatever it says, and counts for no label.
    labels = pairs.select(*by, F.col("truth").alias("label")).distinct()
    per_post = pairs.select(*by, "post_id", F.inline(sides)).join(labels, [*by, "label"], "left_semi").groupBy(*by, "post_id", "label").agg(
        *[F.sum(c).alias(c) for c in ("tp", "support", "predicted")]
    )
    pattern = F.array_sort(F.collect_list(F.struct("label", "tp", "support", "predicted"))).alias("pattern")
    patterns = per_post.groupBy(*by, "post_id").agg(pattern).groupBy(*by, "pattern").agg(F.count("*").alias("posts"))
    drawn = patterns.select(*by, "pattern", F.posexplode(_weights(resamples)(F.xxhash64(*by, F.to_json("pattern")), "posts")).alias("resample", "weight"))
    counted = drawn.where("weight > 0").select(*by, "resample", "weight", F.inline("pattern")).groupBy(*by, "resample", "label").agg(
        *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in ("tp", "support", "predicted")]
    )
    scores = ev.label_scores(counted, [*by, "resample"]).select(
        *by, "resample", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in metrics]))
    )
    tails = F.percentile(F.when(F.col("resample") > 0, F.col("score")), F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    return scores.groupBy(*by, "metric").agg(F.max(F.when(F.col("resample") == 0, F.col("score"))).alias("value"), tails.alias("tails")).select(
        *by, "metric", "value", F.least(F.col("tails")[0], F.lit(1.0)).alias("low"), F.least(F.col("tails")[1], F.lit(1.0)).alias("high")
    )
