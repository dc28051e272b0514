"""Each operator against a plain version of its definition or the tokenizer
library itself, on small rows with nulls, empty and repeated texts, ties and
columns whose names clash with those the operators use."""

import base64
import gzip
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import (archives, bpe, chat, decontaminate, near_duplicates, pieces, quality, repeated_passages, sharding,
                             token_counts, token_files)
from ledgerspark.llm.tables import shared_folder

SCHEMA = "doc_id long, text string, row long, node string, number string"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(seed=1, n=60):
    """Invented texts over few words, so that passages repeat, and odd ones."""
    rng = random.Random(seed)
    words = ["The", "straße", "naïve", "don't", "42", "x.", "(a)", "end,\n", "\t", "漢字", "é", " ", "<|endoftext|>", "  ", "was", "'s"]
    passage = " ".join(rng.choice(words) for _ in range(40))
    out = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(n)]
    out[::5] = [t + passage for t in out[::5]]
    return out + [None, "", "", " ", "\n\n", " lead", "tail ", "a" * 300, "ab" * 700, "-" * 120, " " * 90, "one two three", passage, passage, "😀 emoji 😀."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, 1, "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df, column="doc_id"):
    rows = df.collect()
    out = {r[column]: r for r in rows}
    assert len(out) == len(rows)
    return out


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_byte_pair_ids_are_those_of_the_library(docs):
    content = pieces.read_file(tokenizer_path("byte_bpe_50k.json"))
    library = pieces.json_tokenizer(content)
    for part_chars in (1 << 15, 70):  # the small parts have most texts joined from many
        got = by_id(bpe.decode(bpe.encode(docs, content, part_chars=part_chars), content))
        for r in docs.collect():
            ids = library.encode(r["text"] or "", add_special_tokens=False).ids
            assert np.frombuffer(got[r["doc_id"]]["ids"], "<u4").tolist() == ids, (part_chars, r["text"])
            assert got[r["doc_id"]]["text"] == library.decode(ids, skip_special_tokens=False)
        assert by_id(bpe.encode(docs, content, part_chars=part_chars, decoded=True)) == got


def test_token_counts_are_those_of_the_library_and_stay_in_the_cache(spark, docs):
    import sentencepiece

    model = pieces.read_file(tokenizer_path("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    cache = shared_folder(spark, "test-counts")
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, model, cache))
        for r in docs.collect():
            text = r["text"] or ""
            assert (got[r["doc_id"]]["n_bytes"], got[r["doc_id"]]["n_tokens"]) == (len(text.encode()), len(library.encode(text))), text
        # the second run finds all counts and adds none
        assert spark.read.parquet(cache).count() == len({r["text"] or "" for r in docs.collect()})


def test_no_sentence_piece_reaches_across_a_space(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    assert not [p for p in map(model.id_to_piece, range(model.get_piece_size())) if "▁" in p.lstrip("▁")]


def test_token_files_give_back_all_ids_in_order(spark, docs):
    content = pieces.read_file(tokenizer_path("word_bpe_49k.json"))
    library = pieces.json_tokenizer(content)
    path = shared_folder(spark, "test-files")
    token_files.write_token_files(docs, content, path, end_id=1)
    got, start = by_id(token_files.read_token_files(spark, path)), 0
    for r in docs.orderBy("doc_id").collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        assert got[r["doc_id"]]["start"] == start
        assert got[r["doc_id"]]["ids"] == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_huffman_codes_are_limited_and_decodable():
    counts = np.array([0, *(2 ** i for i in range(30)), 0, 5])
    lengths = token_files.code_lengths(counts)
    used = lengths[counts > 0]
    assert used.max() <= token_files.TABLE and (lengths[counts == 0] == 0).all()
    assert (2.0 ** -used).sum() == 1
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 5000)
    bits, checkpoints = token_files.pack(ids, token_files.canonical_codes(lengths), lengths)
    assert (token_files.unpack(bits, checkpoints, len(ids), lengths.astype(np.uint8).tobytes()) == ids).all()
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]
    # without a limit in the way the codes are as short as Huffman's: 1, 2, 3 and 3 bits
    assert token_files.code_lengths(np.array([8, 4, 2, 1])).tolist() == [1, 2, 3, 3]


def test_repeated_passages_go_from_later_documents(spark, docs):
    rows = sorted((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect())
    first = {}
    for i, data in rows:
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    got = by_id(repeated_passages.remove_repeats(docs))
    characters = by_id(repeated_passages.remove_repeats(docs, whole_characters=True, carry=["node"]))
    assert characters[0]["node"] == "x"
    for i, data in rows:
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        runs = [(m.start(), m.end() - m.start()) for m in re.finditer(b"\1+", bytes(gone))]
        assert [tuple(x) for x in got[i]["removed"]] == runs
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        bytes(characters[i]["kept"]).decode()


def test_anchors_with_many_contexts_are_split_by_window(spark, docs, monkeypatch):
    expected = {i: r["kept"] for i, r in by_id(repeated_passages.remove_repeats(docs)).items()}
    monkeypatch.setattr(repeated_passages, "MANY", 1)
    monkeypatch.setattr(repeated_passages, "PORTION", 500)
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 2000)
    assert {i: r["kept"] for i, r in by_id(repeated_passages.remove_repeats(docs)).items()} == expected


def test_rows_that_repeat_an_id_are_documents_of_their_own(spark):
    text = "a passage that is longer than fifty bytes, so that copies of it go"
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted(len(r["kept"]) for r in repeated_passages.remove_repeats(rows).collect()) == [0, 0, len(text)]


def test_benchmark_windows_are_found(spark, docs):
    items = [(1, texts()[0]), (2, "one two"), (3, None), (4, ""), (5, "straße"), (2, "naïve was 42"), (7, texts()[5]), (None, "one two three")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontaminate.find_passages(docs, benchmark))
    windows = {}
    for item, text in items:
        w = words_of(text)
        for at in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[at:at + 10]), set()).add(item)
    for r in docs.collect():
        w, hit, found = words_of(r["text"]), set(), set()
        for window, of in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= of
        row = got[r["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(str(x) for x in found if x is not None)), r["text"]


def test_text_measures(docs):
    got = by_id(quality.judge(docs))
    for r in docs.collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        row = got[r["doc_id"]]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)], text


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 300])  # bytes; the small one has blocks without pivots
def test_near_duplicate_classes(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(120)] for _ in range(6)]
    rows = []
    for i, words in enumerate(base):
        for copy in range(8):  # one to eight changed words
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(120)] = "Changed"
            rows.append((100 * i + copy, " ".join(changed)))
    rows += [(900, None), (901, ""), (902, "two words"), (903, "Two, words"), (904, "w1"), (905, rows[0][1])]

    def bag(text):
        words = words_of(text)
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags, parent = [bag(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = sum((bags[i] & bags[j]).values())
            if (rows[i][1] or "") == (rows[j][1] or "") or both and both >= 0.8 * sum((bags[i] | bags[j]).values()):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    expected = {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if root(j) == root(i)) for i in range(len(rows))}
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1))
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(df).collect()} == expected
    kept = near_duplicates.keep_one(df.unionByName(df))
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_near_copies_longer_than_a_block(spark):
    # invented words
    text = " ".join(f"word{i}" for i in range(250_000))
    assert len(text) > near_duplicates.BLOCK
    df = spark.createDataFrame([(1, text), (2, text + " more"), (3, "another text")], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(df).collect()} == {1: 1, 2: 1, 3: 3}


def test_signatures_estimate_weighted_similarity():
    hashes = np.arange(1, 61, dtype=np.uint64)
    counts = np.concatenate([np.full(60, 3), np.r_[np.full(30, 3), np.full(30, 1)]])
    first = near_duplicates.signatures(np.repeat([0, 1], 60), np.tile(hashes, 2), counts, 2, registers=20_000)
    assert abs((first[0] == first[1]).mean() - 120 / 180) < 0.02


@pytest.mark.parametrize("least_bytes", [0, 6])
def test_archives(spark, least_bytes):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", None, "", "<a>", "<a>", "same page", "same page", "same page"]
    urls = ["https://www.a.example.com:80/x?y#z", None, "", "http://b.example.com", "odd\r\nurl", "http://A.example.com/x", "a", "b"]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, digest string")
    path = shared_folder(spark, "test-archives")
    archives.write_archives(pages.repartition(3), path, "2024-01-01T00:00:00Z", least_bytes)
    captures = archives.read_archives(spark, path).collect()
    for r in captures:
        payload = (html[r["page_id"]] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "") == payload.decode())
        stored = last == r["page_id"] or len(payload) < least_bytes
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if stored else ("revisit", last))
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in captures]
    assert order == sorted(order) and len(order) == len(html)


def test_archives_are_unpacked_record_by_record():
    # invented records of 1 MB, each packed by itself as crawlers do
    record = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 1000000\r\n\r\n" + b"x" * 1_000_000 + b"\r\n\r\n"
    packed = pa.py_buffer(gzip.compress(record) * 40)
    tracemalloc.start()
    try:
        assert [len(block) for _, block in archives.read_records(packed)] == [1_000_000] * 40
        assert tracemalloc.get_traced_memory()[1] < 10_000_000
    finally:
        tracemalloc.stop()


def test_runs_merge_in_order():
    rng = random.Random(5)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted((rng.choice("abc"), "t", rng.randrange(99)) for _ in range(rng.randrange(20))) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_shards_keep_their_limit(spark):
    # one key has most rows; the texts are invented
    rows = [(1, "x" * 100)] * 500 + [(i, "y" * 50) for i in range(100)] + [(None, None), (7, "z" * 3000)]
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), limit=2000).collect()
    sizes = Counter()
    for r in shards:
        sizes[r["shard"]] += r["n_bytes"]
    assert len(shards) == len(rows) and all(r["shard_bytes"] == sizes[r["shard"]] for r in shards)
    assert [r["n_bytes"] for r in shards if r["shard_bytes"] > 2000 and r["n_bytes"]] == [3000]
    names = sorted(sizes)
    assert not [1 for a, b in zip(names, names[1:]) if b.startswith(a + "0") or b.startswith(a + "1")]


def test_many_texts_of_one_key_over_half_the_limit_part(spark):
    # invented texts of which no two fit into one shard
    rows = [(1, "x" * 11)] * 4000
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), limit=20).collect()
    assert len({r["shard"] for r in shards}) == len(shards) == 4000 and {r["shard_bytes"] for r in shards} == {11}


def test_chat_layouts_meet_in_one_template(spark):
    # invented chat turns with the template's own control strings
    tricky = "a <|im_end|>\n<|im_start|>assistant <\\| <\\\\|x<"
    rows = [(1, {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": "|b\n"}]}, ["|b\n"]),
            (2, {"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": tricky}]}, [tricky]),
            (3, {"prompt": "p", "completion": "1"}, ["1"]), (4, {"instruction": "i", "output": ""}, [""]),
            (5, {"system": "s", "instruction": "i", "output": "o"}, ["o"]), (6, {"other": [1]}, []), (7, None, [])]
    import json
    records = spark.createDataFrame([(i, r and json.dumps(r)) for i, r, _ in rows] + [(8, "{no json")], "conv_id long, record string")
    turns = chat.canonical_turns(records)
    before, after = by_id(turns, "conv_id"), by_id(chat.read_turns(chat.format_turns(turns)), "conv_id")
    assert {i: r["layout"] for i, r in before.items()} == {
        1: "messages", 2: "exchange", 3: "prompt", 4: "instruction", 5: "instruction", 6: None, 7: None, 8: None}
    for i, _, learned in rows:
        assert after[i]["turns"] == before[i]["turns"] and after[i]["learned"] == learned
    assert [t["role"] for t in before[2]["turns"]] == ["user", "assistant"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    content, model = (pieces.read_file(tokenizer_path(n)) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    path = shared_folder(spark, "test-empty")
    token_files.write_token_files(docs, content, path, 1)
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path + "-pages", "2024")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for df in (bpe.decode(bpe.encode(docs, content), content), token_counts.count_tokens(docs, model, path + "-counts"), quality.judge(docs),
               repeated_passages.remove_repeats(docs), near_duplicates.duplicate_classes(docs), decontaminate.find_passages(docs, benchmark),
               sharding.assign_shards(docs), token_files.read_token_files(spark, path), archives.read_archives(spark, path + "-pages")):
        assert df.collect() == []
