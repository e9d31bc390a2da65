"""All pipeline stages on small documents, and operators on tables whose columns have the names that they use themselves."""

import hashlib
import random

import corpus_pipeline
from pyspark.sql import functions as F

from stancekit.llm import contamination, near_duplicates, packing, repetition, secret_findings

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "san", "vo") for b in ("ro", "ne", "du", "pas", "li", "gut", "ber")]
ITEM = " ".join(random.Random("item").choices(WORDS, k=30))


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_all_stages(spark, scratch):
    # The password is made up for the test.
    secret = prose(2) + ' password = "hunter2x9" ' + prose(3)
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(1) + " more"), (4, secret), (5, prose(5) + " " + ITEM), (6, None), (7, ""), (8, "spam " * 500), (None, prose(9)), (10, prose(10, 9000))]
    path, schema = scratch("tables"), "doc_id long, text string, lang string, source string, n_chars long, found string"
    docs = spark.createDataFrame([(i, t, None, None, None if t is None else len(t), "further") for i, t in rows], schema)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    kept, seen = spark.read.parquet(f"{path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, path).write.parquet(f"{path}/{name}")
        kept = spark.read.parquet(f"{path}/{name}")
        assert kept.columns == docs.columns
        seen.append({r["doc_id"] for r in kept.collect()})
    assert seen[0] == {1, 2, 3, 4, 5, None, 10}
    assert len(seen[1] & {1, 2, 3}) == 1 and seen[1] - {1, 2, 3} == {4, 5, None, 10}
    assert seen[2] == seen[3] == seen[1] - {5}
    texts = {r["doc_id"]: r for r in kept.collect()}
    assert texts[4]["text"] == secret.replace("hunter2x9", "[SECRET]") and texts[4]["n_chars"] == len(texts[4]["text"])
    packed = corpus_pipeline.run(spark, path)
    assert {r["doc_id"] for r in packed.collect()} == seen[3] and packed.where("doc_id = 10").count() > 1


def test_columns_with_names_that_operators_use(spark):
    own = ["found", "secrets_found", "place_in_table", "item_number", "kept", "key", "row", "value", "label", "block"]
    docs = spark.createDataFrame([(i, prose(i), None, *own) for i in range(4)], "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in own)).checkpoint()
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    results = {
        "secrets": secret_findings.redact_secrets(docs),
        "contamination": contamination.drop_contaminated(docs, items),
        "near-duplicates": near_duplicates.drop_near_duplicates(docs),
        "packing": packing.pack(docs.withColumn("length", F.lit(3)), 10).drop("length", "sequence_id", "offset"),
    }
    for name, result in results.items():
        assert result.columns == docs.columns, name
        assert sorted(map(str, result.collect())) == sorted(map(str, docs.collect())), name


def test_long_list_of_hashes_holds_one_secret(spark):
    """The secret and the list are made up for the test."""
    hashes = "\n".join(f"{hashlib.sha1(str(i).encode()).hexdigest()}  file{i}.bin" for i in range(8000))
    text = hashes + '\npassword = "hunter2x9"\n'
    found = secret_findings.secrets(spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")).collect()
    assert [(r["value"], text[r["place"] - 1 :][:9]) for r in found] == [("hunter2x9", "hunter2x9")]


def test_forest_overrules_the_rule_by_labelled_findings(spark):
    """All values are made up: here what is assigned to a token in test folders is known to be no secret."""
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    text = lambda i: f'{prose(i, 20)} token = "{value(i)}" {prose(i + 1, 20)}'
    docs = spark.createDataFrame([(i, text(i), "tests/data" if i % 2 else "src") for i in range(80)], "doc_id long, text string, source string")
    assert secret_findings.secrets(docs).count() == 80
    labelled = secret_findings.candidates(docs.where("doc_id < 40")).withColumn("label", F.when(F.col("path") == "src", 1.0).otherwise(0.0))
    assert {r["doc_id"] % 2 for r in secret_findings.secrets(docs, labelled).collect()} == {0}


def test_counts_of_the_quality_rules(spark):
    text = "One two. One two.\nline & more\n\n  \nline & more\nOne two. é#"
    row = repetition.repetition_rules(spark.createDataFrame([(text,)], "text string")).first()
    words = text.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), 3, 1, len(repeated))
