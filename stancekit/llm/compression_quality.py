"""Text quality from how well two zstandard dictionaries compress a text.

One dictionary is built from text labelled good and one from text labelled
bad.  A text is compressed with each; the difference of the two sizes, divided
by the text's own size, is positive if it is more like the good text.  A
logistic curve fitted to labelled texts turns that into a probability.

Only the dictionaries and the curve are learnt from a sample, of at most
``per_label`` texts for each label and purpose; every whole text is scored.  A
null text counts as empty, and an empty text scores as one that neither
dictionary helps.  Without labelled texts of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that each sampled document gives to its dictionary.
EXCERPT_BYTES = 700
#: Longer documents are not drawn for the sample, which bounds what reaches the driver.
SAMPLE_TEXT_BYTES = 32_000
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the curve: probability = 1 / (1 + exp(-(intercept + slope * difference)))."""

    good: bytes
    bad: bytes
    intercept: float
    slope: float

    def probability(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * differences, -500, 500)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False)


def size_differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """By how much the good dictionary makes each text smaller than the bad one does, by its own size."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    return np.array([(len(with_bad.compress(t)) - len(with_good.compress(t))) / max(len(t), 1) for t in texts])


def _excerpts(texts: list[bytes]) -> bytes:
    """Text from all over the documents: from the first its start, from the next a little further in, and so on."""
    parts = []
    for i, text in enumerate(texts):
        start = max(0, len(text) - EXCERPT_BYTES) * (i % 8) // 7
        parts.append(text[start : start + EXCERPT_BYTES])
    return b"\n".join(parts)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a slightly shrunk logistic regression, by Newton's method."""
    scale = float(np.std(x)) or 1.0
    rows, weights = np.column_stack([np.ones(len(x)), x / scale]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curvature, rows.T @ (y - p) - 1e-3 * weights)
    return float(weights[0]), float(weights[1] / scale)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", per_label: int = 1000) -> CompressionModel | None:
    """Learn from documents whose ``label`` is 1 (good) or 0 (bad); None if one kind is missing.

    For each label, ``per_label`` documents with the lowest key hashes make the dictionary and up to three times as
    many others fit the curve, in the labels' own proportions.
    """
    ids = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))
    drawn = [ids.where(F.col("label") == kind).orderBy(F.xxhash64(key), key).limit(4 * per_label) for kind in (0, 1)]
    # At most 8 * per_label keys, so the broadcast is bounded.
    sample = (
        docs.where(F.octet_length(text).between(1, SAMPLE_TEXT_BYTES))
        .select(key, F.col(text).cast("binary").alias("text"))
        .join(F.broadcast(drawn[0].unionAll(drawn[1])), key)
        .select("label", "text", F.xxhash64(key).alias("turn"))
        .toPandas()
        .sort_values("turn", kind="stable")
    )
    shares = {row["label"]: row["count"] for row in ids.groupBy("label").count().collect()}
    by_label = {kind: [bytes(t) for t in sample.text[sample.label == kind]] for kind in (0, 1)}
    if min(map(len, by_label.values())) < 2:
        return None
    cut = {kind: min(per_label, len(texts) // 2) for kind, texts in by_label.items()}
    good, bad = (_excerpts(by_label[kind][: cut[kind]]) for kind in (1, 0))
    left = {kind: by_label[kind][cut[kind] :] for kind in (0, 1)}
    # Both labels keep their true shares, or the probabilities would be off.
    unit = min(len(left[kind]) / shares[kind] for kind in (0, 1))
    left = {kind: texts[: max(1, round(unit * shares[kind]))] for kind, texts in left.items()}
    differences = size_differences(left[0] + left[1], good, bad)
    return CompressionModel(good, bad, *_logistic(differences, np.repeat([0.0, 1.0], [len(left[0]), len(left[1])])))


def score(docs: DataFrame, model: CompressionModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of ``docs``: its ``key`` and ``score``, the probability that the text is good."""
    chosen = docs.select(F.col(key), F.col(text).cast("binary").alias("text"))
    if model is None:
        return chosen.select(key, F.lit(0.5).alias("score"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            scores = model.probability(size_differences(texts, model.good, model.bad))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [key, "score"])

    return chosen.mapInArrow(rows, chosen.select(key, F.lit(0.0).alias("score")).schema)
