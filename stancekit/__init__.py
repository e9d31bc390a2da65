"""stancekit: prepare, label and score annotated political text with Spark.

The package turns multi-facet ideology annotations into one consensus lean
per post, draws repeatable samples, labels posts through a pluggable language
model client, resolves retried model calls, scores labellers against human
judgements, and analyses fact-check notes about the same posts.  Every job is
a function from DataFrames (or table paths) to a DataFrame, so it composes
with ``DataFrame.transform`` and runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
