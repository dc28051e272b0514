"""Every fiftieth document against all others, compared in full."""

import os
from collections import Counter, defaultdict

import pytest

from ledgerspark.llm import near_duplicates

from .test_operators import words_of


def bags(rows):
    for i, text in rows:
        words = words_of(text)
        yield i, Counter(" ".join(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def similar_pairs(rows):
    """(query, other) of all pairs with a weighted similarity of 0.8 or more."""
    all_bags = dict(bags(rows))
    having = defaultdict(list)
    for i, bag in all_bags.items():
        for shingle, n in bag.items():
            having[shingle].append((i, n))
    for q in (i for i in all_bags if i % 50 == 0):
        both = Counter()
        for shingle, n in all_bags[q].items():
            for i, m in having[shingle]:
                both[i] += min(n, m)
        total = sum(all_bags[q].values())
        yield from ((q, i) for i, n in both.items() if i != q and n >= 0.8 * (total + sum(all_bags[i].values()) - n))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_similar_documents_share_a_class(spark, size):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "documents.parquet")).select("doc_id", "text")
    pairs = list(similar_pairs(docs.collect()))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    found = sum(classes[a] == classes[b] for a, b in pairs)
    print(size, len(pairs), "pairs,", found, "found")
    assert pairs and found >= 0.99 * len(pairs)
