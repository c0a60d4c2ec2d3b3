"""Token encoding, counts and stores against the public tokenizer libraries; URL rules and archives."""

from __future__ import annotations

import base64
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm import bpe, token_counts, token_store, url_filter, warc
from cohortflow.llm.frames import open_folder, shared_folder
from cohortflow.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5_000, dtype=np.uint64)
    index = PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:3])) == 3
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(keys[[0, 0]])


def test_encoder_agrees_with_tiktoken(vocabulary):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    letters = "aab \n\t\x1c\x85\u2028\u200bst'.,1é漢😀́　Az"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(2_000)] + ["ab" * 30_000]
    for text, ids in zip(texts, bpe.Encoder(vocabulary).encode(texts), strict=True):
        assert ids.tolist() == expected.encode_ordinary(text)


def test_round_trip(spark, sf001, vocabulary):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    back = bpe.with_token_ids(docs, vocabulary).select("text", bpe.decode(F.col("token_ids"), vocabulary).alias("bytes"))
    assert all((r.text or "").encode() == bytes(r.bytes) for r in back.collect())


def test_line_counts_add_up(spark, vocabulary):
    texts = ["", "one line", "ends here.\nand\n\n goes  on\n", None, "漢字 and é\n" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = token_counts.section_token_counts(docs, vocabulary, token_counts.line_sections(F.col("text"))).collect()
    totals = Counter()
    for row in rows:
        totals[row.doc_id] += row.n_tokens
        assert texts[row.doc_id][row.start:row.end].rstrip("\n") == texts[row.doc_id].split("\n")[row.section]
    whole = bpe.Encoder(vocabulary).encode(t or "" for t in texts)
    assert [totals[i] for i in range(len(texts))] == [len(ids) for ids in whole]


def test_crossing_token_counts_once(spark, vocabulary):
    docs = spark.createDataFrame([(1, "the the")], "doc_id int, text string")
    spans = F.expr("array(named_struct('start', 0, 'end', 4), named_struct('start', 4, 'end', 99), named_struct('start', 9, 'end', 3))")
    counts = [r.n_tokens for r in token_counts.section_token_counts(docs, vocabulary, spans).collect()]
    assert counts == [1, 1, 0]


def test_token_store(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    rows = [(n, None if n == 5 else f"Word{n} it's\na  Test, no. {n}" * (n % 7)) for n in range(-20, 200)] + [(3, "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    folder = shared_folder(spark, "test-store")
    with open(path, encoding="utf-8") as source:
        token_store.write_store(docs, folder, source.read())
    found = sorted(token_store.read_documents(docs, folder, token_store.checksum).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    expected = Counter()
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[(key, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.value) for r in found) == expected
    assert [r.doc_id for r in found] == sorted(key for key, _ in rows)
    for row in found:
        assert row.start == start
        start += row.n_tokens
    absent = spark.createDataFrame([(10_000,), (-21,), (None,)], "doc_id bigint")
    assert token_store.read_documents(absent, folder, token_store.checksum).count() == 0


def judge(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [(len(a + b), a + b, v) for a, b, v in rules if (host == a or host.endswith(f".{a}")) and path.startswith(b)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("name", [token_store.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_stored_ids_are_the_library_s(spark, monkeypatch, name):
    # Made-up words: letters that change when normalised, marks in and after words, special tokens.
    odd = ["a.b ab. Ab? x.. ... .", "\u0915\u093c. \u0958 \u0958. \u0130, \u0130", "it's 12. caf\u00e9; cafe\u0301!", "", " \n ",
           "<|endoftext|>. <|endoftext|>", "ab ab. ab, AB", "a  b   c"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        definition = source.read()
    library = Tokenizer.from_str(definition)
    monkeypatch.setattr(token_store, "SHARD_IDS", 40)
    monkeypatch.setattr(token_store, "NEAR_BYTES", 8)
    folder = shared_folder(spark, "odd-store")
    docs = spark.createDataFrame(list(enumerate(odd * 4)), "doc_id int, text string")
    token_store.write_store(docs, folder, definition)
    wanted = docs.where("doc_id % 3 <> 1")
    found = token_store.read_documents(wanted, folder, token_store.checksum)
    assert {r.doc_id: r.value for r in found.collect()} == {
        i: zlib.crc32(np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes())
        for i, t in enumerate(odd * 4) if i % 3 != 1}
    assert found.rdd.getNumPartitions() > 3


WITHOUT_PACKAGE = """
import sys
sys.path.append(sys.argv[1])
from pyspark.sql import SparkSession, functions as F
from cohortflow.llm import bpe, packing, quality_rules, token_counts, token_store
from cohortflow.llm.frames import shared_folder
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
docs = spark.createDataFrame([(1, "one text", "en"), (2, None, None)], "doc_id bigint, text string, lang string")
known, definition = bpe.load_vocabulary(), open(sys.argv[3], encoding="utf-8").read()
assert bpe.with_token_ids(docs, known).select(bpe.decode(F.col("token_ids"), known)).count() == 2
assert quality_rules.keep_good(docs, known).count() == 0
assert len(token_counts.section_token_counts(docs, known, token_counts.line_sections(F.col("text"))).collect()) == 1
folder = shared_folder(spark, "store")
token_store.write_store(docs, folder, definition)
assert len(token_store.read_documents(docs, folder, token_store.checksum).collect()) == 2
assert packing.pack(docs, definition).select("doc_id").distinct().count() == 2
"""


def test_workers_need_no_package(scratch_dir):
    root = Path(token_store.__file__).resolve().parents[2]
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", WITHOUT_PACKAGE, str(root), scratch_dir, path], cwd=scratch_dir, check=True, env=environment)


def test_url_rules(spark, sf001):
    rules = [tuple(r) for r in spark.sql(url_filter.PAGE_RULES).collect()]
    odd = [(-1, None), (-2, ""), (-3, "example.org/es/"), (-4, "http://EXAMPLE.org/es/x?y"), (-5, "http://badexample.org/es/"),
           (-6, "http://a.b.example.org?x=/es/"), (-7, "x://example.org/en/1#/"), (-8, "http://.org/"), (-9, "http://com/de/://")]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").union(spark.createDataFrame(odd * 2, "page_id bigint, url string"))
    got = url_filter.judge_urls(pages.withColumn("rule", F.lit("old")), spark.sql(url_filter.PAGE_RULES))
    assert Counter(map(tuple, got.collect())) == Counter((r.page_id, r.url, *judge(r.url, rules)) for r in pages.collect())
    none = url_filter.judge_urls(pages, spark.sql(url_filter.PAGE_RULES).where("false"), default="block")
    assert none.where("verdict = 'block' and rule is null").count() == pages.count()


def test_archive_round_trip_and_audit(spark):
    rows = [(n, None if n == 3 else f"http://host/{n}", None if n == 4 else f"<p>{n}</p>\r\n\r\n" * n) for n in range(40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(2)
    folder = shared_folder(spark, "test-archive")
    index = warc.write_archive(pages, folder)
    back = Counter((r.url, bytes(r.payload)) for r in warc.read_payloads(index, folder).collect())
    assert back == Counter((url or "", (html or "").encode()) for _, url, html in rows)

    sound = warc.record_digests(index, folder)
    assert warc.damaged_records(sound, sound).count() == 0
    spot = index.where("id = 17").first()
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/{spot.file}") as source:
        data = bytearray(source.read())
    data[spot.offset + 20] ^= 1
    with files.open_output_stream(f"{path}/{spot.file}", compression=None) as out:
        out.write(bytes(data))
    found = warc.damaged_records(sound, warc.record_digests(index, folder)).collect()
    assert [(r.file, r.offset) for r in found] == [(spot.file, spot.offset)]
    other = next(r.file for r in index.collect() if r.file != spot.file)
    with files.open_input_file(f"{path}/{other}") as source:
        longer = source.read() + b"more"
    with files.open_output_stream(f"{path}/{other}", compression=None) as out:
        out.write(longer)
    found = warc.damaged_records(sound, warc.record_digests(index, folder)).collect()
    assert sorted((r.file, r.offset) for r in found) == sorted([(spot.file, spot.offset), (other, len(longer) - 4)])
    shorter = sound.where(~((F.col("file") == spot.file) & (F.col("offset") == spot.offset)))
    assert [r.second_digest for r in warc.damaged_records(sound, shorter).collect()] == [None]
