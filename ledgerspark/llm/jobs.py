"""Jobs over the tables of a folder: each applies one operator, with its usual
parameters, to a whole table. Tokenizer files are looked up in the folder
``tokenizers``, by default the one that TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import archives, bpe, decontaminate, near_duplicates, quality, repeated_passages, repeated_words, sharding, token_counts, token_files
from .pieces import read_file
from .tables import shared_folder

CRAWL_TIME = "2024-06-30T00:00:00Z"
CONTEXT_TOKENS = 4096
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    return read_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages and list their captures by URL key and time."""
    path = shared_folder(spark, "archives")
    archives.write_archives(table(spark, folder, "pages"), path, CRAWL_TIME)
    return archives.read_archives(spark, path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each of 64 MB at most."""
    return sharding.assign_shards(table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return repeated_passages.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first document that is nearly the same."""
    return near_duplicates.duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed the context. ``cache``
    is the folder of earlier counts; without one the job starts its own."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers),
                                       cache or shared_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of all documents, and which pass the quality rules."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"))


def written_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files, and list what these hold."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), path, END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the texts decoded from them."""
    content = tokenizer_file("byte_bpe_50k.json", tokenizers)
    decoded = bpe.encode(table(spark, folder, "documents"), content, decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def new_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one has in the same order,
    and a digest of the others."""
    left = repeated_words.remove_repeated_words(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
