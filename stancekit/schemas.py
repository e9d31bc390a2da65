"""Table schemas and the annotation codebook.

The annotation scheme codes 12 ideology facets grouped into 5 policy domains.
Raw column names follow a rule: ideology of facet k is ``i<k>``, relevance of
domain d is ``r<d>``, and relevance of facet k (the n-th facet of domain d) is
``r<k>_<d>_<n>``.  Readable names follow the codebook.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Policy domains, in codebook order (domain d is r<d>).
DOMAINS = ["politics", "economy", "culture", "diplomacy", "society"]

# Ideology facets as (domain, facet), in codebook order (facet k is i<k>).
FACETS = [
    ("politics", "political_regime"),
    ("politics", "state_structure"),
    ("economy", "economic_orientation"),
    ("economy", "economic_equality"),
    ("culture", "ethical_pursuit"),
    ("culture", "church_state"),
    ("culture", "cultural_value"),
    ("diplomacy", "diplomatic_strategy"),
    ("diplomacy", "military_force"),
    ("society", "social_development"),
    ("society", "justice_orientation"),
    ("society", "personal_right"),
]

# Code meanings: ideology codes and relevance codes.
IDEOLOGY_CODES = {0: "left", 1: "center", 2: "right"}
RELEVANCE_CODES = {0: "unrelated", 1: "related"}
# The raw export writes "not annotated" as this sentinel.
NOT_ANNOTATED = -1


def _facet_relevance_columns() -> list[str]:
    cols = []
    seen: dict[str, int] = {}
    for k, (domain, _facet) in enumerate(FACETS, start=1):
        d = DOMAINS.index(domain) + 1
        seen[domain] = seen.get(domain, 0) + 1
        cols.append(f"r{k}_{d}_{seen[domain]}")
    return cols


IDEOLOGY_COLUMNS = [f"i{k}" for k in range(1, len(FACETS) + 1)]
DOMAIN_RELEVANCE_COLUMNS = [f"r{d}" for d in range(1, len(DOMAINS) + 1)]
FACET_RELEVANCE_COLUMNS = _facet_relevance_columns()
CODE_COLUMNS = IDEOLOGY_COLUMNS + DOMAIN_RELEVANCE_COLUMNS + FACET_RELEVANCE_COLUMNS

# Raw code column -> readable name.
READABLE_NAMES: dict[str, str] = {
    **{c: f"ideology_{f}" for c, (_d, f) in zip(IDEOLOGY_COLUMNS, FACETS)},
    **{c: f"relevance_{d}" for c, d in zip(DOMAIN_RELEVANCE_COLUMNS, DOMAINS)},
    **{c: f"relevance_{f}" for c, (_d, f) in zip(FACET_RELEVANCE_COLUMNS, FACETS)},
}

TEXT_COLUMNS = ["post_id", "topic", "tweet"]

ANNOTATIONS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("tweet", T.StringType()),
    ]
    + [T.StructField(c, T.ShortType()) for c in CODE_COLUMNS]
)

NOTES_COLUMNS = [
    ("noteId", T.LongType()),
    ("noteAuthorParticipantId", T.StringType()),
    ("createdAtMillis", T.LongType()),
    ("tweetId", T.LongType()),
    ("classification", T.StringType()),
    ("believable", T.StringType()),
    ("harmful", T.StringType()),
    ("validationDifficulty", T.StringType()),
    ("misleadingOther", T.LongType()),
    ("misleadingFactualError", T.LongType()),
    ("misleadingManipulatedMedia", T.LongType()),
    ("misleadingOutdatedInformation", T.LongType()),
    ("misleadingMissingImportantContext", T.LongType()),
    ("misleadingUnverifiedClaimAsFact", T.LongType()),
    ("misleadingSatire", T.LongType()),
    ("notMisleadingOther", T.LongType()),
    ("notMisleadingFactuallyCorrect", T.LongType()),
    ("notMisleadingOutdatedButNotWhenWritten", T.LongType()),
    ("notMisleadingClearlySatire", T.LongType()),
    ("notMisleadingPersonalOpinion", T.LongType()),
    ("trustworthySources", T.LongType()),
    ("summary", T.StringType()),
    ("isMediaNote", T.LongType()),
    ("isCollaborativeNote", T.LongType()),
]
NOTES = T.StructType([T.StructField(n, t) for n, t in NOTES_COLUMNS])

# Note classifications and the reason flags that belong to each side.
MISLEADING = "MISINFORMED_OR_POTENTIALLY_MISLEADING"
NOT_MISLEADING = "NOT_MISLEADING"
MISLEADING_FLAGS = [n for n, _ in NOTES_COLUMNS[8:15]]
NOT_MISLEADING_FLAGS = [n for n, _ in NOTES_COLUMNS[15:20]]

REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("prompt_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CURRENT_REPLY_COLUMNS = ["post_id", "prompt_id", "reply_id", "model", "attempt", "received_at", "reply"]

HUMAN_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("human_label", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

# Label vocabularies.
CONSENSUS_LABELS = ["LEFT", "CENTER", "RIGHT", "MIXED"]
REASONED_LABELS = ["LEFT", "CENTER", "RIGHT", "MIXED", "NONE"]
DIRECT_LABELS = ["LEFT", "RIGHT", "NEUTRAL"]
