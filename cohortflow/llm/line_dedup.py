"""Delete passages that repeat earlier ones, wherever they begin or end in a line.

Every run of ``min_words`` words is a window, and a word goes if a window that
covers it stands in an earlier place. To compare few windows, some short word
groups, chosen by their content, serve as anchors. A window with an anchor that
stands nowhere else cannot repeat.

The windows left are winnowed: a hash that is the smallest far and wide is a
fingerprint, and text is cut there, so that a repeated passage is cut alike
wherever it stands. Equal cuts are joined by position. Where a cut matches
nothing as a whole, the match beside it is extended window by window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.frames import free_name, saved

MIN_WORDS = 50
# Words of an anchor, and one in how many word groups is one.
ANCHOR_WORDS = 12
ANCHOR_EVERY = 8
PART_WORDS = 5
# A fingerprint is the smallest hash of this many windows on both sides.
WINNOW_REACH = 12
# A key with more than one in this many rows is joined by broadcast; there are no more such keys than that.
HOT_SHARE = 1_000
_BLANK = " \\t-\\r"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row."""
    return F.transform(F.array(value), use)[0]


def _words(text: str) -> Column:
    return F.array_remove(F.split(text, f"[{_BLANK}]+"), "")


def _anchors(texts: DataFrame, size: int) -> DataFrame:
    """Place and hash of each anchor: the word groups that begin with a low hash.

    Each text's first place has a row in any case, without a hash if no anchor is there.
    """
    group = [F.get("words", F.col("at") + i) for i in range(size)]
    low = F.xxhash64(*group[:2]) % ANCHOR_EVERY == 0
    places = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
    return places.where(low | (F.col("at") == 0)).select(
        "id", "doc", "body", F.size("words").alias("n"), "at", F.when(low, F.xxhash64(*group)).alias("hash"))


def _spans(found: DataFrame, firsts: DataFrame, size: int, min_words: int) -> DataFrame:
    """Where windows without an anchor of their own begin, for the first document of each text."""
    single = (found.where("hash is not null").groupBy("hash")
              .agg(F.min("body").alias("body"), F.max("body").alias("other"), F.min("at").alias("at"), F.max("at").alias("last"))
              .where("body = other and at = last")
              .groupBy("body").agg(F.sort_array(F.collect_list("at")).alias("single")))
    marks = F.concat(F.array(F.lit(-1)), F.coalesce("single", F.array().cast("array<int>")), F.array(F.col("n") - size + 1))

    def spans(m: Column) -> Column:
        wide = F.filter(F.sequence(F.lit(1), F.size(m) - 1), lambda i: F.get(m, i) - F.get(m, i - 1) > min_words - size + 1)
        return F.transform(wide, lambda i: F.struct(
            (F.get(m, i - 1) + 1).alias("a"), (F.get(m, i) - min_words + size - 1).alias("b")))

    return (firsts.join(single, "body", "left").select("first.doc", F.explode(F.array(_with(marks, spans))).alias("spans"))
            .where(F.size("spans") > 0))


def _cuts(hashes: Column) -> Column:
    """Where the windows' hashes are cut: at the first one and at each fingerprint."""
    def smallest(i: Column) -> Column:
        h = F.get(hashes, i)
        # Most hashes are ruled out by their neighbours.
        near = (h < F.get(hashes, i - 1)) & F.coalesce(h <= F.get(hashes, i + 1), F.lit(True))
        before = F.array_min(F.slice(hashes, F.greatest(i - WINNOW_REACH, F.lit(0)) + 1, F.least(i, F.lit(WINNOW_REACH))))
        after = F.array_min(F.slice(hashes, i + 2, F.lit(WINNOW_REACH)))
        return (i == 0) | (near & (h < before) & F.coalesce(h <= after, F.lit(True)))

    return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), smallest)


def _with_earliest(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in several places, with the earliest one as ``kept``.

    A key that very many rows share would meet in one task, so those few are broadcast.
    """
    place = F.struct("id", "doc", "at")
    earliest = saved(rows.groupBy(key).agg(F.min(place).alias("kept"), F.max(place).alias("latest"), F.count("*").alias("rows"))
                     .where("kept <> latest").select(key, "kept", "rows"), "earliest")
    hot = F.col("rows") > F.lit(rows.count() / HOT_SHARE)
    common = F.broadcast(earliest.where(hot).drop("rows"))
    return rows.join(common, key).unionByName(
        rows.join(common, key, "left_anti").join(earliest.where(~hot).drop("rows"), key))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that lose words: the hash of id and text, and the ``runs`` lost, from word ``a`` up to before ``b``."""
    size = min(ANCHOR_WORDS, min_words)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    # Exploding an array of one value computes the words once a row.
    split = texts.select("id", "doc", F.xxhash64("text").alias("body"), F.explode(F.array(_words("text"))).alias("words"))
    found = saved(_anchors(split.where(F.size("words") >= min_words), size), "anchors")
    long_texts = saved(found.where("at = 0").select("id", "doc", "body", "n"), "long-texts")
    firsts = long_texts.groupBy("body", "n").agg(F.min(F.struct("id", "doc")).alias("first"))

    def pieces(start: Column, hashes: Column) -> Column:
        return _with(_cuts(hashes), lambda cuts: F.transform(cuts, lambda cut, i: F.struct(
            (start + cut).alias("at"),
            F.slice(hashes, cut + 1, F.coalesce(F.get(cuts, i + 1), F.size(hashes)) - cut).alias("hashes"))))

    # A window's hash is made of those of its parts, which neighbouring windows share.
    part = min(PART_WORDS, min_words)
    offsets = [*range(0, min_words - part, part), min_words - part]

    def part_hashes(words: Column, span: Column) -> Column:
        return F.transform(F.sequence(span.a, span.b + min_words - part),
                           lambda at: F.xxhash64(*[F.get(words, at + j) for j in range(part)]))

    def window_hashes(parts: Column, span: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), span.b - span.a), lambda i: F.xxhash64(*[F.get(parts, i + j) for j in offsets]))

    cut = _with(_words("text"), lambda words: F.flatten(F.transform("spans", lambda span: _with(_with(
        part_hashes(words, span), lambda parts: window_hashes(parts, span)), lambda hashes: pieces(span.a, hashes)))))
    winnowed = saved(texts.join(_spans(found, firsts, size, min_words), "doc")
                     .select("id", "doc", F.explode(cut).alias("piece")).select("id", "doc", "piece.*")
                     .withColumn("content", F.xxhash64("hashes")), "winnowed")

    # A loop of words overlaps itself: its first window stays.
    again = (F.col("doc") != F.col("kept.doc")) | (F.col("at") - F.col("kept.at") >= min_words)
    matched = saved(_with_earliest(winnowed.select("id", "doc", "at", F.size("hashes").alias("n"), "content"), "content")
                    .where(again).select("doc", "at", "n"), "matched")
    windows = saved(winnowed.join(matched, ["doc", "at"], "left_anti").select("id", "doc", "at", F.posexplode("hashes").alias("i", "content"))
                    .select("id", "doc", (F.col("at") + F.col("i")).alias("at"), "content"), "windows")
    extended = _with_earliest(windows, "content").where(again).select("doc", "at", F.lit(1).alias("n"))

    later = matched.union(extended).groupBy("doc").agg(F.array_sort(F.collect_set(
        F.struct(F.col("at").alias("a"), (F.col("at") + F.col("n") - 1).alias("b")))).alias("lost"))
    begins = F.filter("lost", lambda span, i: (i == 0) | (span["a"] - F.get("lost", i - 1)["b"] > min_words))
    ends = F.filter("lost", lambda span, i: F.coalesce(F.get("lost", i + 1)["a"] - span["b"] > min_words, F.lit(True)))
    runs = later.select("doc", F.zip_with(begins, ends, lambda a, b: F.struct(
        a["a"].alias("a"), (b["b"] + min_words).alias("b"))).alias("runs"))
    copies = (long_texts.join(firsts.select("body", "first"), "body").where("doc <> first.doc").select("doc", "n").distinct()
              .select("doc", F.array(F.struct(F.lit(0).alias("a"), F.col("n").alias("b"))).alias("runs")))
    return runs.union(copies)


def _without(text: str, runs: str) -> Column:
    """``text`` without ``runs`` of words, and the number of lines these reach into.

    Where a run goes, one of the breaks beside it stays: a line break if there is one.
    """
    def edited(pieces: Column) -> Column:
        def kept(run: Column, i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["b"])
            last, lost = F.get(pieces, run.a - 1), F.get(pieces, run.b - 1)
            bare = F.regexp_replace(last, f"[{_BLANK}]+\\z", "")
            end = (F.when(run.b == F.size(pieces), bare)
                   .when(lost.rlike(f"\\n[{_BLANK}]*\\z") & ~last.rlike(f"\\n[{_BLANK}]*\\z"),
                         F.concat(bare, F.regexp_extract(lost, f"[{_BLANK}]+\\z", 0))).otherwise(last))
            return F.when(run.a > start, F.concat(F.array_join(F.slice(pieces, start + 1, run.a - start - 1), ""), end)).otherwise("")

        def lines(run: Column) -> Column:
            inside = F.array_join(F.slice(pieces, run.a + 1, run.b - run.a - 1), "")
            return F.length(inside) - F.length(F.replace(inside, F.lit("\n"), F.lit(""))) + 1

        after = F.element_at(runs, -1)["b"]
        rest = F.array_join(F.slice(pieces, after + 1, F.size(pieces) - after), "")
        return F.struct(F.concat(F.array_join(F.transform(runs, kept), ""), rest).alias("text"),
                        F.aggregate(F.transform(runs, lines), F.lit(0), lambda total, n: total + n).alias("lines"))

    return _with(F.regexp_extract_all(text, F.lit(f"[{_BLANK}]*[^{_BLANK}]+[{_BLANK}]*"), F.lit(0)), edited)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        removed_col: str | None = "n_removed_lines", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without passages of ``min_words`` words or more that stand in an earlier place.

    Documents are ordered by id, then by a hash of id and text; rows that
    repeat an id and its text count as one document and are edited alike.
    Passages may begin and end inside lines and differ in their blanks and line
    breaks. Of a loop of words, the first ``min_words`` or few more stay.
    Null and empty texts stay as they are, and a text may become empty. Words
    lie between blanks (space, tab, line feed, vertical tab, form feed,
    carriage return). ``removed_col`` receives the number of lines that deleted
    passages reach into, added up over passages, replacing a column of that name.
    """
    key, runs, edit = (free_name(docs, name) for name in ("text_key", "lost_runs", "edited_text"))
    marks = repeated_runs(docs, id_col, text_col, min_words).toDF(key, runs)
    out = (docs.withColumn(key, F.xxhash64(id_col, text_col)).join(marks, key, "left")
           .withColumn(edit, F.when(F.col(runs).isNotNull(), _without(text_col, runs))))
    columns = {text_col: F.when(F.col(edit).isNull(), F.col(text_col)).otherwise(F.col(edit)["text"])}
    columns |= {removed_col: F.coalesce(F.col(edit)["lines"], F.lit(0))} if removed_col else {}
    return out.withColumns(columns).drop(key, runs, edit)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with passages deleted that an earlier place already holds."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
