"""Corpus operators against brute-force versions, on the documents table and on made-up odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import bpe, jaccard_join, line_dedup, mixing, quality_rules, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, removed string, id string"

# Made up for these tests: nulls, blanks, a long text, copies, a repeated row and a repeated id.
PASSAGE = "\n".join(" ".join(f"w{line}x{word}" for word in range(20)) for line in range(4))
ODD = [
    (1, None, None, None, None, None, None),
    (2, "", "en", "a", 0, "x", "x"),
    (3, " \n\t\n ", "en", "a", 5, None, "y"),
    (4, "one", "zz", "a", 3, None, None),
    (5, "one", "en", "b", 3, None, None),
    (6, f"intro words\n{PASSAGE}\n\nend", "en", "b", None, None, None),
    (7, f"{PASSAGE}\nother end", "en", "b", None, None, None),
    (8, f"{PASSAGE}\nother end", "en", "b", None, None, None),
    (8, f"{PASSAGE}\nother end", "en", "b", None, None, None),
    (8, "a second text under the same id", "en", "b", None, None, None),
    (9, "la " * 50_000, "fr", None, None, None, None),
    (None, "no id here", "en", "b", None, None, None),
]


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


# ------------------------------------------------------------- near copies

def linked(rows, words, percent) -> Counter:
    sets = []
    for _, text in rows:
        found = WORD.findall((text or "").translate(LOWER))
        spans = range(max(len(found) - words, 0) + 1) if found else ()
        sets.append({tuple(found[i:i + words]) for i in spans})
    parent, holders = list(range(len(rows))), defaultdict(list)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        for j, n in Counter(j for s in own for j in holders[s]).items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                parent[root(i)] = root(j)
        for s in own:
            holders[s].append(i)
    first = {}
    for i, (key, _) in enumerate(rows):
        first[root(i)] = min(first.get(root(i), key), key)
    return Counter((key, len(sets[i]), first[root(i)]) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(documents, words, percent):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert counted(jaccard_join.jaccard_components(documents, words=words, percent=percent)) == linked(rows, words, percent)


def test_large_group_of_near_copies(spark):
    base = [f"t{i}" for i in range(200)]
    rows = [(n, " ".join(base[:n % 190] + [f"edit{n}"] + base[n % 190 + 1:])) for n in range(300)]
    rows += [(1000 + n, " ".join(f"r{n}q{i}" for i in range(60))) for n in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert counted(jaccard_join.jaccard_components(docs, words=3, percent=90)) == linked(rows, 3, 90)


def test_components_of_odd_rows(odd_rows):
    got = counted(jaccard_join.jaccard_components(odd_rows))
    assert got[(1, 0, 1)] == got[(2, 0, 2)] == got[(3, 0, 3)] == 1
    assert got[(5, 1, 4)] == 1
    assert got[(7, 78, 6)] == 1
    assert got[(8, 78, 6)] == 2
    assert sum(got.values()) == len(ODD)
    kept = jaccard_join.drop_near_copies(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 8, 9]


def test_near_copies_are_told_by_their_texts(spark):
    # Made-up rows: different texts under one id, a row without an id that links two others, rows without words.
    base = [f"w{i}" for i in range(100)]
    middle, other = [*base[:93], *[f"x{i}" for i in range(7)]], [f"y{i}" for i in range(100)]
    far = [*[f"z{i}" for i in range(7)], *middle[7:]]
    rows = [(5, base, "b"), (None, middle, "m"), (6, far, "f"), (5, other, "o"), (None, other[:50], "p"), (None, other[:50], "p"),
            (7, [], "e"), (7, [], "e"), (None, [], "n")]
    docs = spark.createDataFrame([(i, " ".join(w), tag) for i, w, tag in rows], "doc_id bigint, text string, doc_key string")
    groups = counted(jaccard_join.jaccard_components(docs))
    assert groups[(6, 96, 5)] == groups[(None, 96, 5)] == 1
    assert groups[(None, 46, None)] == 2
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_key for r in kept.collect()) == ["b", "e", "e", "n", "o", "p"]


def test_empty_tables(odd_rows, vocabulary):
    empty = odd_rows.where("false")
    assert jaccard_join.jaccard_components(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert quality_rules.keep_good(empty, vocabulary).count() == 0
    assert bpe.with_token_ids(empty, vocabulary).count() == 0
    assert sketch.with_sketch(empty).count() == 0


# ------------------------------------------------------------- line dedup

def without_repeats(rows, min_words=50):
    """The words that stay of each text, comparing every run of ``min_words`` words."""
    texts = {key: WORD.findall(text or "") for key, text in rows}
    first, kept = {}, {}
    for key, words in sorted(texts.items()):
        lost = set()
        for at in range(len(words) - min_words + 1):
            there, begin = first.setdefault(tuple(words[at:at + min_words]), (key, at))
            if there != key or at - begin >= min_words:
                lost |= set(range(at, at + min_words))
        kept[key] = [word for at, word in enumerate(words) if at not in lost]
    return kept


def test_line_dedup_matches_brute_force(documents):
    expected = without_repeats([(r.doc_id, r.text) for r in documents.collect()])
    got = {r.doc_id: WORD.findall(r.text or "") for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert got == expected


@pytest.mark.parametrize("min_words", [3, 23])
def test_line_dedup_of_other_lengths(documents, min_words):
    some = documents.where("doc_id % 4 = 0")
    expected = without_repeats([(r.doc_id, r.text) for r in some.collect()], min_words)
    got = {r.doc_id: WORD.findall(r.text or "") for r in line_dedup.drop_repeated_lines(some, min_words=min_words).collect()}
    assert got == expected


def test_anchors_are_found_without_lambda_functions(documents, capsys):
    # Spark generates no code for lambda functions, and this step visits every word.
    texts = documents.selectExpr("doc_id as id", "doc_id as doc", "doc_id as body", "text").select(
        "id", "doc", "body", F.explode(F.array(line_dedup._words("text"))).alias("words"))
    line_dedup._anchors(texts.where("size(words) >= 50"), 12).explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan
    assert "lambda" not in plan


def test_line_dedup_inside_lines(spark):
    # Made up for this test: one passage, broken into lines in different places.
    passage = [f"w{i}" for i in range(60)]
    rows = [(1, f"start {' '.join(passage)} end"),
            (2, f"above\nbefore {' '.join(passage[:30])}\n{' '.join(passage[30:])} after\nbelow"),
            (3, f"other {' '.join(passage)}\nnext line"),
            (4, f"next line\n{' '.join(passage[:49])} too short")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("above\nbefore after\nbelow", 2), 3: ("other\nnext line", 1), 4: (rows[3][1], 0)}


def test_line_dedup_of_odd_rows(odd_rows):
    rows = line_dedup.drop_repeated_lines(odd_rows, removed_col="removed").collect()
    got = Counter((r.doc_id, r.text, r.removed) for r in rows)
    assert got[(7, "other end", 4)] == 1
    assert got[(8, "", 5)] == 2
    assert got[(9, " ".join(["la"] * 50), 1)] == 1
    assert sum(n for (_, _, removed), n in got.items() if removed) == 4


# ------------------------------------------------------------- quality

def test_base_counts_match_brute_force(documents, odd_rows, vocabulary):
    for docs in (documents, odd_rows):
        rows = docs.select("text", quality_rules.measure(F.col("text"), F.col("lang"), vocabulary).alias("q")).collect()
        for row in rows:
            text = row.text or ""
            words = WORD.findall(text)
            windows = list(zip(words, words[1:], words[2:], strict=False))
            times = Counter(windows)
            repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
            lines = [line for line in text.split("\n") if WORD.search(line)]
            expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                        len(lines) - len(set(lines)), len(repeated))
            assert tuple(row.q)[:5] == expected
            assert row.q.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_verdicts_agree_with_labels(spark, data_root, vocabulary):
    folder = data_root / "sf0.01"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    judged = docs.join(labels, "doc_id").select("quality", quality_rules.measure(F.col("text"), F.col("lang"), vocabulary).alias("q"))
    rows = judged.where("q.n_words >= 50").select("quality", "q.kept").collect()
    right = sum(r.kept == bool(r.quality) for r in rows)
    assert right >= 0.98 * len(rows)


def test_quality_verdicts_without_a_language(spark, data_root, vocabulary):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet")) for name in ("documents", "labels"))
    own, none = (quality_rules.measure(F.col("text"), lang, vocabulary) for lang in (F.col("lang"), F.lit(None).cast("string")))
    rows = docs.join(labels, "doc_id").select("quality", own.alias("own"), none.alias("none")).where("not own.base_failed").collect()
    bad = [r for r in rows if not r.quality and not r.own.kept]
    assert len(bad) > 20
    assert sum(r.none.kept for r in bad) <= 0.05 * len(bad)
    assert sum(r.none.kept != r.own.kept for r in rows) <= 0.01 * len(rows)


def test_main_script():
    # Made-up texts: one main script each, with a few letters of another.
    texts = {"Latin": "Ein schöner Tag, да", "Cyrillic": "добрый день OK", "Greek": "καλημέρα abc", "Korean": "안녕하세요 ok",
             "Chinese and Japanese": "今日はとても良い日です ok", "Arabic": "مرحبا بكم ab", "Indic": "नमस्ते दुनिया ab"}
    for script, text in texts.items():
        assert quality_rules.script_band(text) is quality_rules.SCRIPT_BANDS[script][1]
    assert quality_rules.script_band(None) is quality_rules.script_band("12 !") is quality_rules.OTHER_SCRIPTS


# ------------------------------------------------------------- mixing

def test_copies_of_a_tiny_source_come_from_many_rows(spark, monkeypatch):
    docs = spark.range(8_000).selectExpr("id as doc_id", "if(id = 7, 'tiny', 'large') as source", "'x' as text")
    plain = counted(mixing.mix_sources(docs, smoothing=0.0, seed=3))
    monkeypatch.setattr(mixing, "MAX_COPIES", 50)
    assert counted(mixing.mix_sources(docs, smoothing=0.0, seed=3)) == plain
    assert 3_500 < sum(n for row, n in plain.items() if row[1] == "tiny") < 4_500


def test_mixing_meets_weights_and_repeats_itself(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id < 18000, 'large', 'small') as source", "cast(id as string) as text")
    mixed = mixing.mix_sources(docs, {"large": 1, "small": 3}, seed=7)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["large"] - 5_000) < 5 * 5_000 ** 0.5
    assert abs(counts["small"] - 15_000) < 5 * 15_000 ** 0.5
    assert counted(mixed) == counted(mixing.mix_sources(docs.repartition(5), {"large": 1, "small": 3}, seed=7))
    per_doc = Counter(mixed.where("source = 'small'").groupBy("doc_id").count().select("count").toPandas()["count"])
    assert per_doc[7] / 2_000 == pytest.approx(0.146, abs=0.04)


def test_mixing_of_odd_rows(odd_rows):
    mixed = mixing.mix_sources(odd_rows, smoothing=1.0)
    assert mixed.columns == odd_rows.columns
    assert mixing.mix_sources(odd_rows, {}).count() == 0


# ------------------------------------------------------------- sketches

def test_sketches_estimate_overlap(spark):
    words = [f"w{i}" for i in range(20_000)]
    rows = [(" ".join(words), " ".join(words[:10_000]), " ".join(words[5_000:7_000]))]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    for name in "abc":
        df = sketch.with_sketch(df, name, f"s_{name}")
    row = df.select(sketch.likeness("s_a", "s_b").alias("like"), sketch.containment("s_c", "s_a").alias("inside"),
                    sketch.containment("s_a", "s_c").alias("held"),
                    (sketch.merge("s_b", "s_c") == F.col("s_b")).alias("merged")).first()
    assert row.like == pytest.approx(0.5, abs=0.05)
    assert row.inside > 0.99
    assert row.held == pytest.approx(0.1, abs=0.03)
    assert row.merged


def test_sketches_of_short_texts(documents):
    short = documents.where(F.size(F.split("text", " ")) < 100).select("text", F.expr(
        "concat(left(text, length(text) - int(length(text) / 3)), ' and another end')").alias("edited"))
    for name in ("text", "edited"):
        short = sketch.with_sketch(short, name, f"s_{name}")
        short = sketch.with_sketch(short, name, f"all_{name}", fraction=1)
    error = F.abs(sketch.likeness("s_text", "s_edited") - sketch.likeness("all_text", "all_edited"))
    assert short.agg(F.avg(error)).first()[0] < 0.1


def test_sketches_of_odd_rows(odd_rows):
    sizes = {(r.doc_id, r.text): len(r.sketch) for r in sketch.with_sketch(odd_rows).collect()}
    assert sizes[(1, None)] == sizes[(2, "")] == sizes[(3, " \n\t\n ")] == 0
    assert sizes[(4, "one")] == 1
    assert len(sizes) == len(ODD) - 1
