"""Jobs over the tables ``documents``, ``benchmark`` and ``labels`` of one folder, one function each."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.llm import alignment, chat_format, collocations, compression_quality, contamination, language_model, near_duplicates, packing, repeated_passages, repetition, secret_findings, token_counts, token_files
from stancekit.llm.encoding import text_slices, tokenizer_path
from stancekit.session import work_dir
from stancekit.sources.tables import read_table


def _remainder(key: str, divisor: int):
    """Remainder of the CRC-32 of a key written as text, which deals documents out to folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as compressed files, read them back and describe what each document holds."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    ids = F.col("ids")
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in each document, and whether they exceed a context of 1024."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.token_counts(docs, tokenizer_path("byte_bpe_50k.json"), work_dir(spark, "token-counts"), limit=1024)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind each verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repetition.repetition_rules(docs).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_remainder("doc_id", 5) != 0)
    scored = compression_quality.score(docs, compression_quality.fit(docs, labels))
    return scored.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and the one that stands for each class."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training sequence of 4096 tokens each document, or piece of a longer one, is packed into, and where."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place each piece of ``docs`` in a sequence; the ids themselves are described by their number and checksum."""
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=capacity)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(described, capacity)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they have."""
    return contamination.contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets; a digest stands for each secret, so that the report spreads none."""
    found = secret_findings.secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under counts and under the recurrent network, a seventh of them held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    training = docs.where(~held_out)
    path = work_dir(spark, "word-counts")
    language_model.count_words(training).write.parquet(path)
    counts = spark.read.parquet(path)
    model = language_model.fit(training, counts)
    scored = language_model.score(docs, model, counts, training.count())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left once every passage of 200 bytes that occurs twice is gone, and its digest."""
    left = repeated_passages.remove_repeated(read_table(spark, tables_dir, "documents"))
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    return left.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in each document, and how usual their links are."""
    path = work_dir(spark, "aligned")
    aligned = alignment.align(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    alignment.as_links(aligned.withColumn("groups_sha256", digest).drop("groups")).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    alignment.pair_counts(links).write.parquet(f"{path}/pairs")
    usual = alignment.link_counts(links, spark.read.parquet(f"{path}/pairs"))
    documents = links.where("document is not null").select("row", "document.*")
    counted = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return documents.join(usual, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", counted("n_best"), counted("count_sum"), "groups_sha256")


def best_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the formatted texts back, and describe their turns and what a model would be trained on."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = pa.schema(dict(zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the conversation that is being read; its parts may go on in the next batch
        for batch in batches:
            for rows in text_slices(batch, "text"):
                done = []
                for key, part, text, learnt in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "part", "text", "learnt"))):
                    if part == 0:
                        done += [last] if last else []
                        last = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    for role, said in chat_format.read_turns(text):
                        last[1] += 1
                        last[2].update(f"{role}\n{said}\n".encode())
                    in_bytes = text.encode()
                    for span in learnt:
                        said = chat_format.unescape(in_bytes[span["start"] : span["end"]].decode())
                        last[3] += len(said)
                        last[4].update(said.encode())
                    last[5] += len(text)
                yield described(done)
        yield described([last] if last else [])

    def described(done: list[list]) -> pa.RecordBatch:
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done]
        return pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in rows], schema=types)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return chat_format.format_conversations(turns).mapInArrow(of_batches, schema)
