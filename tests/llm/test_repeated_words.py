"""Removal of repeated word sequences against a plain version of its rule."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import repeated_passages, repeated_words


def expected(rows, length=13):
    """By id: number of words, number of removed words, kept words."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at:at + length]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - length + 1):
            if first[tuple(own[at:at + length])] < i:
                gone.update(range(at, at + length))
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def rows(seed=2):
    """Invented texts over few words with shared passages, and odd ones."""
    rng = random.Random(seed)
    words = ["The", "the", "straße", "漢字", "a b", "x.", "é"]
    passages = [" \t".join(rng.choice(words) for _ in range(n)) for n in (12, 13, 14, 40)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts = [t + "\n" + rng.choice(passages) + " " + rng.choice(words) for t in texts]
    texts += [None, "", "", " \n", "w " * 30, "w  " * 40, "one two three", *passages, *passages, "long" * 5000, texts[3], texts[3]]
    return [(7 * i % 1009 - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("chunk, segment", [(8 << 20, 16 << 20), (900, 400)])
def test_repeated_words_go_from_later_documents(spark, monkeypatch, chunk, segment):
    monkeypatch.setattr(repeated_words, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_words, "SEGMENT_BYTES", segment)
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows()], "doc_id long, text string, row string, number int, chunk int")
    got = repeated_words.remove_repeated_words(docs.repartition(3), carry=["number"])
    assert got.columns == ["doc_id", "number", "n_words", "n_removed", "kept"]
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got.collect()} == expected(rows())


def test_rows_without_an_order_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] is None, r["n_removed"]) for r in repeated_words.remove_repeated_words(docs).collect()) == [
        (False, 13), (False, 13), (True, 0)]
    assert repeated_words.remove_repeated_words(docs.limit(0)).collect() == []


def test_sketch_never_counts_too_little():
    values = np.random.default_rng(4).integers(0, 3000, 5000).astype(np.uint64)
    assert (repeated_words.estimated_counts(values) >= np.bincount(values.astype(int))[values.astype(int)]).all()
    distinct = np.random.default_rng(5).choice(1 << 32, 100_000, replace=False).astype(np.uint64)
    assert (repeated_words.estimated_counts(distinct) > 1).mean() < (1 - np.exp(-1 / repeated_words.LOAD)) ** repeated_words.ROWS


@pytest.mark.parametrize("remove", [repeated_words.remove_repeated_words, repeated_passages.remove_repeats])
def test_carried_columns_that_are_never_null(spark, remove):
    docs = spark.range(3).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.struct(F.lit(1).alias("a"), F.array(F.struct(F.lit("x").alias("b"))).alias("c")).alias("d"),
        F.create_map(F.lit("k"), F.struct(F.lit(2).alias("e"))).alias("m"))
    assert sorted((r["doc_id"], r["d"]["c"][0]["b"], r["m"]["k"]["e"]) for r in remove(docs, carry=["d", "m"]).collect()) == [(i, "x", 2) for i in range(3)]
