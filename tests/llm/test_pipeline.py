"""The stages of the corpus pipeline on small invented documents."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

EXTRA = "kept string, removed int, n_bytes int, row string, key int, own int"


def prose(seed, n=60):
    """Invented sentences of ``n`` words, some of them very common ones."""
    rng = np.random.default_rng(seed)
    return " ".join("the" if i % 7 == 3 else f"w{rng.integers(10 ** 6)}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(50, 30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, texts):
    rows = [(i, t, "en", "web", len(t or ""), "k", 1, 2, "r", 3, 4) for i, t in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")


def test_stages_keep_what_they_should(spark, folder):
    shared = prose(7, 40)
    first = [(1, prose(1)), (2, prose(1)), (3, prose(1) + " more"), (4, None), (5, ""), (6, "# $ " * 40), (7, prose(2) + "A " + shared),
             (8, prose(3) + "B " + shared + " " + prose(4)), (9, prose(5) + " " + prose(50, 30)), (9, prose(6)), (None, prose(8))]
    docs, stages = documents(spark, first), dict(corpus_pipeline.STAGES)
    ids = lambda df: sorted((r["doc_id"] for r in df.collect()), key=str)
    good = stages["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns and ids(good) == [1, 2, 3, 7, 8, 9, 9, None]
    distinct = stages["near duplicates"](spark, good, folder)
    assert distinct.columns == docs.columns and ids(distinct) == [1, 7, 8, 9, 9, None]
    new = stages["repeated passages"](spark, distinct, folder)
    assert new.columns == docs.columns and new.dtypes == docs.dtypes
    rows = {r["text"]: r for r in new.collect()}
    assert set(rows) == {t for i, t in first if i in (1, 7, 9, None)} | {prose(3) + "B " + prose(4)}
    changed = rows[prose(3) + "B " + prose(4)]
    assert (changed["doc_id"], changed["n_chars"], changed["kept"], changed["removed"], changed["own"]) == (8, len(changed["text"]), "k", 1, 4)
    unseen = stages["benchmark passages"](spark, new, folder)
    assert unseen.columns == docs.columns and ids(unseen) == [1, 7, 8, 9, None]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    last = stages["tokens"](spark, unseen, folder).collect()
    assert {r["text"] for r in last} == {r["text"] for r in unseen.collect()}
    for r in last:
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(r["text"], add_special_tokens=False).ids and r["n_tokens"] == len(r["ids"]) // 4


def test_an_empty_table_passes(spark, folder):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.collect() == []
