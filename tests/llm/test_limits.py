"""Texts and vocabularies beyond the usual sizes, and white space of all kinds."""

import json
import os
import random

import numpy as np

from ledgerspark.llm import chat, pieces, token_counts, token_files


def test_counts_with_every_kind_of_white_space():
    import sentencepiece

    model = pieces.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = [p.replace("▁", " ") for p in map(library.id_to_piece, range(library.get_piece_size()))]
    with_space = [p for p in vocabulary if set(p) & set("\t\n\v\f\r ") and "\r" in p or p.isspace()]
    rng = random.Random(9)
    parts = with_space * 3 + ["\r\n", "\n", "\t", " ", "One line.", "});", "x", "é", " ", "　", "word"]
    texts = ["One line.\r\nAnother line.\r\n"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(4000)]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    got = token_counts.whole_counts(model, np.frombuffer(b"".join(data), np.uint8), offsets)
    assert [t for t, n in zip(texts, got) if n != len(library.encode(t))] == []


def test_codes_for_more_ids_than_a_table_has_entries():
    rng = np.random.default_rng(3)
    for n in (70_000, 300_000):
        counts = np.ones(n, np.int64)
        counts[:50] = 10 ** 7
        lengths = token_files.code_lengths(counts)
        assert 16 < lengths.max() <= token_files.LONGEST and (2.0 ** -lengths).sum() == 1
        ids = np.concatenate([rng.integers(0, 50, 3000), rng.integers(0, n, 3000)])
        rng.shuffle(ids)
        bits, checkpoints = token_files.pack(ids, token_files.canonical_codes(lengths), lengths)
        assert (token_files.unpack(bits, checkpoints, len(ids), lengths.astype(np.uint8).tobytes()) == ids).all()


def test_remembered_pieces_are_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_BYTES", 1 << 20)
    encoder = pieces.PieceEncoder(lambda found: [list(p) for p in found])
    for i in range(40):
        text = " ".join([*(f"w{i}-{k}" for k in range(1000)), "x" * 50_000]).encode()
        ids, at = encoder.ids(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert ids.astype(np.uint8).tobytes() == text and at.tolist() == [0, len(text)]
        assert len(encoder.known) < 10_000 and encoder.flat.nbytes < 2 << 20


def test_pieces_in_use_are_encoded_once_however_many_others_pass_by(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_BYTES", 1 << 20)
    encoded = []
    encoder = pieces.PieceEncoder(lambda found: encoded.extend(found) or [list(p) for p in found])
    common = [f" common{k}" for k in range(50)]
    for i in range(40):
        text = "".join(["start", *common, *(f" w{i}-{k}" for k in range(1000))]).encode()
        ids, _ = encoder.ids(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert ids.astype(np.uint8).tobytes() == text
    assert len(encoded) == len(set(encoded)) == 40 * 1000 + 51


def test_chat_texts_of_over_twenty_million_characters(spark):
    # invented turns
    text = "word " * 4_200_000
    records = spark.createDataFrame([(1, json.dumps({"messages": [{"role": "user", "content": text}, {"role": "assistant", "content": "ok"}]}))],
                                    "conv_id long, record string")
    turns = chat.canonical_turns(records).selectExpr("layout", "transform(turns, t -> length(t.text)) AS n").first()
    assert (turns["layout"], turns["n"]) == ("messages", [len(text), 2])
