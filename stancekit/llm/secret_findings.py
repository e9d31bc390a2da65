"""Secrets in documents, told from look-alikes by a random forest, in DataFrame operations only.

Any long run of characters that keys and tokens are written in is a candidate,
and so is a shorter value that is assigned to a credential name.
The forest judges each by its length, how often its characters change kind, how
much of it common words of the corpus cover, the path that the document comes
from, and the words around it.  It learns from labelled findings: those of the
caller, or, where there are none, those that ``certain_labels`` can settle from
a name and an assignment in front of the value, or from its issuer's prefix.

The forest is fitted to a bounded sample of the labelled findings; candidates,
common words and verdicts cover all documents and whole texts.  A null text has
no candidates, and a null path counts as empty.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.llm.bounded import broadcast_if_small, free_name
from stancekit.session import checkpoint_root

#: A long run without the names that are assigned to it, as in TOKEN=value; the value is group 1.
CANDIDATE = "(?:[A-Za-z0-9_+/-]{1,60}=(?=[A-Za-z0-9_+/-]))*+((?!=)[A-Za-z0-9_+/=-]{20,})"
#: A value of six characters or more that is assigned to a credential name: what leads to it, and the value.
ASSIGNED = (
    "(?i)((?:token|secret|passw(?:or)?d|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)(?:key|s)?(?:[_-][\\w-]{0,30})?"
    "[\"'`]?\\s{0,3}[=:]{1,2}>?\\s{0,3}[\"'`]?)"
    "(?!\\w+://)([^\\s\"'`<>,;&(){}\\[\\]]{5,}[^\\s\"'`<>,;&(){}\\[\\].:])"
)
#: Values whose first characters tell who issued them.
ISSUED = "^((AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35}|xox[abprs]-[A-Za-z0-9-]{10,})$"
#: Shorter values are candidates only where they are assigned to a credential name.
LONG = 20
#: Characters before and after a candidate in which neighbouring words are looked for.
CONTEXT = 60
CREDENTIAL_NAMES = "(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
PLACEHOLDERS = "(?i)(example|sample|dummy|placeholder|your.?(key|token)|changeme|x{6}|0{8})"
TEST_PATHS = "(?i)(test|example|sample|fixture|mock|docs?/)"
#: Common words that coverage is measured with, and their lengths; longer words hold shorter ones.
DICTIONARY_WORDS, WORD_LENGTHS = 300, (3, 6)
#: Labelled findings of each kind that the forest is fitted to.
SAMPLE_ROWS = 5000
FEATURES = ["length", "transitions", "digits", "coverage", "path_depth", "test_path", "named", "assigned", "placeholder", "issued"]
REDACTED = "[SECRET]"


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Each distinct candidate of a document with what stands around it: key, path, value, place, before, after.

    The place is the first one where a credential name is assigned the value, or else the first of all.  A text is cut at its
    candidates once, so the work grows with its length and not with its length times their number.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(path), F.lit("")).alias("path"), F.col(text).alias("text")).where("text is not null")
    found = None
    for kind, (pattern, group) in enumerate(((ASSIGNED, 2), (CANDIDATE, 1))):
        matched = lambda number: F.regexp_extract_all("text", F.lit(pattern), F.lit(number))
        cut = _computed(rows, matches=matched(0), values=matched(group), between=F.split("text", pattern, -1)).drop("text").where(F.size("values") > 0)
        each = _placed(cut).select("key", "path", F.lit(kind).alias("kind"), "value", "place", "before", "after")
        found = each if found is None else found.unionAll(each)
    first = F.min(F.struct("kind", "place", "path", "before", "after")).alias("first")
    return found.groupBy("key", "value").agg(first).select("key", "first.path", "value", "first.place", "first.before", "first.after")


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with further columns that are computed once, even if functions over arrays use them for each element.

    A plain projection would be merged into the next one, and its expressions into the functions.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def _placed(cut: DataFrame) -> DataFrame:
    """Value, place and neighbourhood of each match, from the ``matches`` of a text, their ``values`` and what lies ``between`` them.

    Values stand at the end of their match.  What stands before a match is summed up by blocks of matches.
    """
    block = 256
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    cut = _computed(cut, sizes=F.transform("matches", lambda match, i: F.length(match) + F.length(F.get("between", i))))
    starts = F.sequence(F.lit(0), F.size("sizes"), F.lit(block))
    cut = _computed(cut, blocks=F.transform(starts, lambda start: total(F.slice("sizes", start + 1, F.lit(block)))))
    passed = lambda i: total(F.slice("blocks", F.lit(1), F.floor(i / block).cast("int"))) + total(F.slice("sizes", i - i % block + 1, i % block))

    def one(value: Column, i: Column) -> Column:
        match, gap = F.get("matches", i), F.get("between", i)
        lead = F.substring(match, F.lit(1), F.length(match) - F.length(value))
        earlier = F.concat(F.coalesce(F.get("matches", i - 1), F.lit("")), gap, lead)
        later = F.concat(F.get("between", i + 1), F.coalesce(F.get("matches", i + 1), F.lit("")))
        place = passed(i) + F.length(gap) + F.length(lead) + 1
        return F.struct(value.alias("value"), place.alias("place"), F.right(earlier, F.lit(CONTEXT)).alias("before"), F.left(later, F.lit(CONTEXT)).alias("after"))

    return cut.select("key", "path", F.inline(F.transform("values", one)))


def common_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent short words of all documents."""
    word = F.explode(F.split(F.lower(text), "[^\\p{L}]+")).alias("word")
    counted = docs.select(word).where(F.length("word").between(*WORD_LENGTHS)).groupBy("word").count()
    return [row.word for row in counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Candidates with the numbers that the forest judges them by."""
    value = F.col("value")
    size = F.length(value)
    changes = F.regexp_count(value, F.lit("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"))
    known = "|".join(sorted(words, key=len, reverse=True)) or "(?!)"
    number = lambda condition: condition.cast("double")
    return found.select(
        "*",
        size.cast("double").alias("length"),
        (changes / size).alias("transitions"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digits"),
        (1 - F.length(F.regexp_replace(F.lower(value), known, "")) / size).alias("coverage"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("path_depth"),
        number(F.col("path").rlike(TEST_PATHS)).alias("test_path"),
        number(F.col("before").rlike(CREDENTIAL_NAMES)).alias("named"),
        number(F.col("before").rlike("[=:]>?\\s*[\"'`]?$")).alias("assigned"),
        number(value.rlike(PLACEHOLDERS)).alias("placeholder"),
        number(value.rlike(ISSUED)).alias("issued"),
    )


def certain_labels(found: DataFrame) -> Column:
    """1 for findings that are surely secrets, 0 for surely none, null for those that only the forest can judge."""
    short = found["length"] < LONG
    varied = (found.digits > F.when(short, 0.1).otherwise(0.15)) & (found.digits < 1) & (found.transitions > F.when(short, 0).otherwise(0.1))
    given = varied & (found.named == 1) & (found.assigned == 1) | (found.issued == 1)
    # What a credential is, as in "password: required", is a plain word.
    word = short & found.value.rlike("^[\\p{L}._-]+$")
    none = (found.digits == 0) & (found.assigned == 0) | (found.placeholder == 1) | (found.digits == 1) | word
    return F.when(given & (found.placeholder == 0), 1.0).when(none & ~given, 0.0)


def secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Candidates that the forest takes for secrets: ``key``, ``value``, ``place`` (in characters, from 1) and ``score``.

    ``labelled`` has the columns of ``candidates`` and ``label`` (1 for a secret, 0 for none).  Without it the
    forest learns from what ``certain_labels`` settles.  Where only one kind is known no forest can be fitted, and what
    ``certain_labels`` calls a secret has score 1.
    """
    checkpoint_root(docs.sparkSession)
    words = common_words(docs, text)
    found = with_features(candidates(docs, key, text, path), words).checkpoint()
    known = found.withColumn("label", certain_labels(found)) if labelled is None else with_features(labelled, words)
    drawn = [known.where(F.col("label") == kind).orderBy(F.xxhash64("value", "key"), "value").limit(SAMPLE_ROWS) for kind in (0, 1)]
    sample = drawn[0].unionAll(drawn[1]).select("label", *FEATURES).checkpoint()
    if sample.select("label").distinct().count() < 2:
        judged = found.where(certain_labels(found) == 1).withColumn("score", F.lit(1.0))
    else:
        gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, featureSubsetStrategy="onethird").fit(gather.transform(sample))
        judged = forest.transform(gather.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return judged.where(F.col("score") >= threshold).select(F.col("key").alias(key), "value", "place", "score")


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``docs`` with every place of its secrets replaced by ``REDACTED``; rows with the same key share their secrets."""
    other, values = free_name(docs, "found"), free_name(docs, "secrets_found")
    found = secrets(docs, labelled, key=key, text=text, path=path).groupBy(F.col(key).alias(other)).agg(F.collect_set("value").alias(values)).checkpoint()
    longest_first = F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    # A short secret may also be part of other words, which stay.
    alone = lambda secret: F.concat(F.lit("(?<![\\p{L}\\p{N}])\\Q"), F.replace(secret, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E(?![\\p{L}\\p{N}])"))
    replaced = lambda kept, secret: F.when(F.length(secret) < LONG, F.regexp_replace(kept, alone(secret), F.lit(REDACTED))).otherwise(F.replace(kept, secret, F.lit(REDACTED)))
    cleaned = F.aggregate(longest_first, F.col(text), replaced)
    joined = docs.join(broadcast_if_small(found), F.col(key).eqNullSafe(F.col(other)), "left")
    return joined.select(*(F.coalesce(cleaned, F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))
