"""Scoring a labeller against a truth column.

All metrics derive from one small table of pair counts per (truth,
prediction).  Building that table is the only pass over the labelled rows: a
hash aggregate with map-side partial counts.  Everything after it works on a
table whose size is the number of observed label pairs, not rows.

Every function accepts ``by``, grouping columns (for example a model or
prompt id) so that several labellers are scored in the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions import percent_text

def _by(by: Sequence[str] | None) -> list[str]:
    return list(by or [])


def _non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # A null label has no place in a label set; fail loudly rather than drop it.
    checks = {c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null label in column {c}"))).otherwise(F.col(c)) for c in cols}
    return df.withColumns(checks)


def pair_counts(
    df: DataFrame, truth: str = "truth", pred: str = "prediction", by: Sequence[str] | None = None
) -> DataFrame:
    """Rows per observed (truth, prediction) pair as ``truth, prediction, n``.

    Labels are compared as exact strings; a null label stays its own group.
    """
    return (
        df.groupBy(*_by(by), F.col(truth).alias("truth"), F.col(pred).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pivot_counts(counts: DataFrame, values: Sequence[str] | None = None, by: Sequence[str] | None = None) -> DataFrame:
    """One row per truth and one column per listed prediction value.

    Unseen combinations are null, not 0; predictions outside ``values`` are not
    shown.  Listing the values keeps Spark from a separate job to find them;
    without a list, every prediction seen gets a column.
    """
    return counts.groupBy(*_by(by), "truth").pivot("prediction", values and list(values)).agg(F.sum("n"))


def confusion_table(
    counts: DataFrame,
    values: Sequence[str] | None = None,
    row_prefix: str = "actually_",
    col_prefix: str = "predicted_",
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Rectangular confusion table with prefixed row and column names.

    The key column is ``actual_label`` holding ``row_prefix + truth``, and each
    listed prediction ``v`` (without a list, each one seen) becomes a column
    ``col_prefix + v``.
    """
    keys = _by(by)
    if values is None:
        # The columns of the result, which have to be known before it is planned.
        values = [r[0] for r in counts.select("prediction").distinct().orderBy("prediction").collect()]
    wide = pivot_counts(counts, values, by)
    # Any text can be an answer, so columns are named by their position.
    named = wide.toDF(*keys, "actual_label", *[f"{col_prefix}{'null' if v is None else v}" for v in values])
    return named.withColumn("actual_label", F.concat(F.lit(row_prefix), F.col("actual_label")))


def label_set(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Distinct labels seen as truth or prediction, sorted by code point.

    Each count row yields both its labels through one ``explode``, so the
    counts are read once.
    """
    keys = _by(by)
    labels = counts.select(*keys, F.explode(F.array("truth", "prediction")).alias("label"))
    return _non_null(labels, ["label"]).distinct().orderBy(*keys, "label")


def confusion_matrix(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Square, zero-filled matrix over the label set, in long form.

    The label set of each group is joined with itself, which is the matrix's
    own size, and the observed counts are joined to that grid, so both spread
    over tasks however many labels there are.
    """
    keys = _by(by)
    labels = _non_null(counts.select(*keys, F.explode(F.array("truth", "prediction")).alias("label")), ["label"]).distinct()
    group = F.struct(*keys) if keys else F.lit(0)
    actual = labels.select(*keys, group.alias("_group"), F.col("label").alias("actual"))
    predicted = labels.select(group.alias("_other"), F.col("label").alias("predicted"))
    grid = actual.join(predicted, F.col("_group").eqNullSafe(F.col("_other"))) if keys else actual.crossJoin(predicted)
    observed = counts.select(group.alias("_seen"), "truth", "prediction", F.col("n").alias("_n"))
    same = F.col("_group").eqNullSafe(F.col("_seen")) & (F.col("actual") == F.col("truth")) & (F.col("predicted") == F.col("prediction"))
    return grid.join(observed, same, "left").select(*keys, "actual", "predicted", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"))


def per_label_accuracy(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per label: ``tp``, ``support``, ``predicted`` and ``accuracy = tp / support``.

    Each count row contributes to its truth label (support and, when correct,
    tp) and to its predicted label (predicted): ``inline`` turns it into those
    two entries in one pass, and one aggregation gives every label of the
    label set, including labels only ever predicted (their accuracy is 0).
    """
    keys = _by(by)
    checked = _non_null(counts, ["truth", "prediction"])
    n = F.col("n").cast("bigint")
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(
            F.col("truth").alias("label"),
            F.when(F.col("truth") == F.col("prediction"), n).otherwise(zero).alias("tp"),
            n.alias("support"),
            zero.alias("predicted"),
        ),
        F.struct(F.col("prediction").alias("label"), zero.alias("tp"), zero.alias("support"), n.alias("predicted")),
    )
    per = checked.select(*keys, F.inline(sides)).groupBy(*keys, "label").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
    )
    return per.withColumn("accuracy", _ratio(F.col("tp"), F.col("support")))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _score_aggs(decimals: int = 2) -> list:
    n = F.sum("support")
    return [
        n.cast("bigint").alias("n"),
        _ratio(F.sum("tp"), n).alias("accuracy"),
        _ratio(F.sum(F.col("support") * _ratio(F.col("tp"), F.col("predicted"))), n).alias("weighted_precision"),
        _ratio(F.sum(F.col("support") * _ratio(F.col("tp"), F.col("support"))), n).alias("weighted_recall"),
        _ratio(
            F.sum(F.col("support") * _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted"))), n
        ).alias("weighted_f1"),
    ]


def scores(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """``n``, accuracy and support-weighted precision, recall and F1 per group.

    With zero denominators counted as 0, weighted recall equals accuracy, and
    weighted F1 weights each label's ``2 tp / (support + predicted)``; it is not
    the harmonic mean of weighted precision and recall.
    """
    return label_scores(per_label_accuracy(counts, by), by)


def label_scores(per_label: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """The same scores from rows that hold ``tp``, ``support`` and ``predicted`` of one label each."""
    return per_label.groupBy(*_by(by)).agg(*_score_aggs())


def weighted_precision(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Support-weighted precision per group; a label never predicted has precision 0."""
    return scores(counts, by).select(*_by(by), "weighted_precision")


def weighted_recall(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Support-weighted recall per group; equal to accuracy."""
    return scores(counts, by).select(*_by(by), "weighted_recall")


def weighted_f1(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Support-weighted per-label F1 per group."""
    return scores(counts, by).select(*_by(by), "weighted_f1")


def accuracy(counts: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Share of pairs whose prediction equals the truth exactly (0 when there are none).

    Computed straight from the pair counts, so an empty input still gives one row.
    """
    keys = _by(by)
    n = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    correct = F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0))
    return counts.groupBy(*keys).agg(n.alias("n"), _ratio(correct, F.sum("n")).alias("accuracy"))


def _summary_agg(decimals: int = 2):
    entries = F.array_sort(F.collect_list(F.struct("label", percent_text("accuracy", decimals).alias("pct"))))
    return F.array_join(F.transform(entries, lambda x: F.concat(x["label"], F.lit(": "), x["pct"])), ", ")


def per_label_summary(counts: DataFrame, by: Sequence[str] | None = None, decimals: int = 2) -> DataFrame:
    """Per-label accuracy as one line, ``LEFT: 66.67%, RIGHT: 100.00%``, in label order.

    The entries of a group are at most its label set, which is small next to
    the rows scored.
    """
    keys = _by(by)
    return per_label_accuracy(counts, by).groupBy(*keys).agg(_summary_agg(decimals).alias("summary"))


def metrics_report(counts: DataFrame, name: str, formatted: bool = True, by: Sequence[str] | None = None) -> DataFrame:
    """One report row per group: Model, Accuracy, Precision, Recall, F1-Score, Per-Label Accuracy.

    ``formatted`` gives percentage strings; otherwise the four scores are
    doubles.  Scores and summary come from one aggregation of the per-label table.
    """
    keys = _by(by)
    rolled = per_label_accuracy(counts, by).groupBy(*keys).agg(*_score_aggs(), _summary_agg().alias("summary"))
    fmt = percent_text if formatted else (lambda c: F.col(c))
    return rolled.select(
        *keys,
        F.lit(name).alias("Model"),
        fmt("accuracy").alias("Accuracy"),
        fmt("weighted_precision").alias("Precision"),
        fmt("weighted_recall").alias("Recall"),
        fmt("weighted_f1").alias("F1-Score"),
        F.col("summary").alias("Per-Label Accuracy"),
    )


def stack_reports(*reports: DataFrame) -> DataFrame:
    """Append report rows of several labellers, keeping duplicates."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
