"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from ledgerspark.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    form = {}
    for w, n in words.items():
        others = [x for x in words if near(w, x)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = (best if best is not None and words[best] >= 10 * n else None, len(others))
    out = {}
    for w, n in words.items():
        root = w
        while form[root][0] is not None:
            root = form[root][0]
        out[w] = (form[w][0], root, n, form[w][1], words.get(form[w][0]))
    return out


def test_variants_are_those_of_a_full_comparison(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))): 10 ** rng.randrange(5) * rng.randrange(1, 4) for _ in range(250)}
    words |= {"": 1, "aaaa" * 200: 5, "aaaa" * 200 + "b": 500, "😀a": 3, "😀": 30, "zz": 1, "zy": 10, "yy": 100, "yx": 1000, "xx": 10000, "xw": 100000}
    rows = [(w, n, 0, "x") for w, n in words.items()] + [(None, 4, 0, "x")]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n int, rank int, form string").repartition(3))
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got.collect()} == expected(words)


def test_words_are_counted_over_all_texts(spark):
    # invented texts
    texts = ["Straßen straßen, STRAssen×strassen", None, "", "naïvely 漢naïvely字 naïvelY_na", "abcdefg1abcdefg", "ÀÉÈÎÔÛÑ àéèîôûñ ÀÉÈÎÔÛÑ", "x" * 5000 + " " + "x" * 5000]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, "y", 1) for t in texts], "text string, word string, n int")
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {w: n for w, n in counts.items() if n > 1 and len(w) > 6}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert spelling.count_words(spark.createDataFrame([], "text string")).collect() == []
