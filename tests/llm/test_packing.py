"""Packed sequences, mined negatives and prefix tries of small tables made for these tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm import hard_negatives, packing, prefix_trie, token_store
from cohortflow.llm.tokenizer import TextEncoder


def definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILE, token_store.TOKENIZER_FILE])
def test_encoder_agrees_with_the_library(name):
    # Made-up texts: blanks of all kinds, marks, digits, letters that change when normalised, special tokens.
    parts = ["a", "b", "La", " ", " ", "\n", "\t", "\x1c", "\x85", " ", "'s", "'T", ".", ",", "1", "²", "é", "É",
             "漢", "\U0001f600", "́", "<|endoftext|>", "<|", "\0", "A.", "ab", "  ", "\n\n", "_", "İ", "Σ"]
    draw = random.Random(3)
    library = Tokenizer.from_str(definition(name))
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(5_000)] + list(library.get_vocab())
    for text, ids in zip(texts, TextEncoder(definition(name)).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_spread_is_nearly_equal():
    sizes = list(range(1, 200))
    windows = packing.spread(sizes, 7)
    assert sorted(i for items in windows for i in items) == list(range(len(sizes)))
    totals = [sum(sizes[i] for i in items) for items in windows]
    assert max(totals) - min(totals) < 0.01 * max(totals)
    assert packing.spread([], 3) == []


def test_packing_keeps_every_id_and_fills_sequences(spark):
    draw = random.Random(5)
    texts = [None, "", "one"] + [" ".join(draw.choices(["word", "another", "Third.", "x9"], k=draw.randint(1, 3_000))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(7, texts[7], "kept")],
                                 "doc_id bigint, text string, start string").repartition(3).withColumn("note", F.lit(None).cast("string"))
    packed = packing.pack(docs, definition(packing.TOKENIZER_FILE))
    assert packed.columns == ["doc_id", "note", "sequence_id", "offset", "start", "length", "doc_tokens", "ids"]
    rows = packed.collect()
    library = Tokenizer.from_str(definition(packing.TOKENIZER_FILE))
    pieces, inside = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
        inside[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        found = sorted(pieces[i])
        assert {n for _, n, _ in found} == {len(ids)}
        if i != 7:
            assert [x for _, _, part in found for x in part] == ids
        assert sum(len(part) for *_, part in found) == len(ids) * (1 + (i == 7))
    padding = 0
    for found in inside.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
        padding += packing.SEQUENCE_TOKENS - end if end & (end - 1) else 0
    assert padding <= 0.01 * sum(r.length for r in rows)
    assert packing.pack(docs.where("false"), definition(packing.TOKENIZER_FILE)).count() == 0


def test_negatives_of_odd_rows(spark):
    # Made-up vectors: ties, a repeated row, nulls, a vector of another length and one that is not finite.
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.5, 0.0]), (2, 1, [0.5, 1.0]), (3, 2, [0.5, 0.0]), (4, 2, [0.45, 0.0]), (4, 2, [0.45, 0.0]),
            (5, 2, [0.39, 0.0]), (6, 2, [0.6, 0.0]), (7, None, [0.5, 0.0]), (8, 2, None), (9, 2, [0.5, None]), (10, 2, [float("nan"), 0.0]),
            (11, 2, [0.5]), (12, 2, []), (None, 2, [0.5, 0.0]), (13, 1, [-1.0, 0.0]), (14, 2, [-1.0, 0.0])]
    vectors = spark.createDataFrame([(i, label, v, "x") for i, label, v in rows], "vec_id bigint, label int, embedding array<float>, id string")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert sorted((r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found) == [
        (positive, rank, negative, 128 * 256, score * 256) for positive in (1, 2)
        for rank, negative, score in ((1, 3, 128), (2, 4, 115), (3, 4, 115))]
    assert hard_negatives.hard_negatives(vectors.where("false"), F.col("vec_id") == 0).count() == 0


def plain_trie(turns) -> set[tuple]:
    members = defaultdict(list)
    for conv, path in turns.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    out = []
    for path, found in members.items():
        below = [p for p in members if p[:len(path)] == path]
        childless = [p for p in below if not any(q[:-1] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        out.append((min(found), len(path), min(members[path[:-1]]) if path else None, len(found),
                    sum(len(p) == len(path) + 1 for p in below), len(childless), saved))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [4, 1 << 18])
def test_trie_over_many_blocks(spark, monkeypatch, block):
    # Made-up chats: few different turns, so that openings are shared and whole chats repeat.
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    draw = random.Random(block)
    turns = {conv: [("user", draw.choice(["hi", "hé", ""])) for _ in range(draw.randint(1, 5))] for conv in range(60)}
    turns |= {conv: [("user", "same"), ("assistant", "again")] for conv in range(60, 100)}
    rows = [(conv, turn or None, role, text or None, "x") for conv, path in turns.items() for turn, (role, text) in enumerate(path)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "no chat", "x")], "conv_id int, turn int, role string, text string, key string")
    found = prefix_trie.conversation_trie(table.repartition(5)).drop("ends_sha256").collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(turns)
    assert prefix_trie.conversation_trie(table.where("false")).count() == 0
