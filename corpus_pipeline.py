"""From raw documents to token ids: the stages of the training corpus.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns documents with the same columns, whatever their names; the
last one returns their tokens. A null text is an empty one, which the quality
rules reject. Rows that repeat an id are documents of their own, and of equal rows
one stays. An empty table passes through all stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import bpe, decontaminate, near_duplicates, quality, repeated_passages
from ledgerspark.llm.jobs import table, tokenizer_file
from ledgerspark.llm.tables import saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.judge(rows, id_column="row").where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id."""
    return near_duplicates.keep_one(docs)


def new_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones. A document of which
    nothing is left goes."""
    new = {"text": F.col("kept").cast("string"), "n_chars": F.length(F.col("kept").cast("string")).cast("long")}
    others = F.struct(*[c for c in docs.columns if c not in new])
    left = repeated_passages.remove_repeats(docs.select("doc_id", "text", others.alias("others")), whole_characters=True, carry=["others"])
    return left.where(F.octet_length("kept") > 0).select(*[new[c].alias(c) if c in new else F.col(f"others.`{c}`") for c in docs.columns])


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have no passage of a benchmark item."""
    key = F.xxhash64("doc_id", "text")
    hit = (decontaminate.find_passages(docs.select(key.alias("key"), "text"), table(spark, folder, "benchmark"), id_column="key")
           .where("n_hit > 0").select("key"))
    return (docs.select(F.struct("*").alias("row"), key.alias("key")).join(hit, "key", "left_anti").select("row.*"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, the packed ``ids`` and the ``text`` that they
    decode to."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"), decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_text),
    ("benchmark passages", unseen_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the documents in a folder, after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
