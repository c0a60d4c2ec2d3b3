"""Allow or block pages by rules on hosts and paths.

A rule has a host, which includes its subdomains, and the beginning of a path.
Each URL is expanded into the host suffixes and path prefixes that a rule could
name. These meet the rules on the first digits of their SHA-256 digests, then
the whole digests are compared, and the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.frames import free_name

SHORT_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PAGE_RULES = """
SELECT * FROM VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z lowered, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _labels(host: Column | str) -> Column:
    return F.size(F.split(host, r"\."))


def _expansions(places: DataFrame, shapes: Sequence[tuple[int, int]]) -> DataFrame:
    """Every (host suffix, path prefix) of a place that has the shape of a rule, with its digest."""
    fitting = F.filter(F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("length")) for a, b in shapes]),
                       lambda s: (s["labels"] <= F.col("n_labels")) & (s["length"] <= F.length("path")))
    suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("shape.labels"))
    return (places.withColumn("n_labels", _labels("host")).select("host", "path", F.explode(fitting).alias("shape"))
            .select("host", "path", F.sha2(F.concat(suffix, F.substr("path", F.lit(1), F.col("shape.length"))), 256)
                    .alias("digest")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (null for none) and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule wins; of
    equal ones, one that blocks. Pages that no rule fits get ``default``; so do
    null URLs and those without ``://``. Rules with a null or without a host
    fit nothing. The four columns replace columns of the same names.
    """
    known = (rules.where("host <> '' and path is not null and verdict is not null")
             .select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
             .withColumn("rule", F.concat("rule_host", "rule_path"))
             .withColumn("rule_digest", F.sha2("rule", 256)))
    shapes = known.select(_labels("rule_host").alias("a"), F.length("rule_path").alias("b")).distinct().collect()
    host, path = free_name(pages, "url_host"), free_name(pages, "url_path")
    split = host_and_path(F.coalesce(url_col, F.lit("")))
    placed = pages.withColumns({host: split[0], path: split[1]})
    if shapes:
        spread = _expansions(placed.select(F.col(host).alias("host"), F.col(path).alias("path")).distinct(), shapes)
        met = spread.join(known, F.substring("digest", 1, SHORT_DIGITS) == F.substring("rule_digest", 1, SHORT_DIGITS))
        order = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", "rule", "verdict")
        best = (met.where("digest = rule_digest").groupBy("host", "path").agg(F.max(order).alias("best"))
                .select(F.col("host").alias(host), F.col("path").alias(path), "best.rule", "best.verdict"))
    else:
        best = known.select(F.col("rule").alias(host), F.col("rule").alias(path), "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return placed.select(*kept, host, path).join(best, [host, path], "left").select(
        *kept, F.col(host).alias("host"), F.col(path).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of ``PAGE_RULES`` on every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(PAGE_RULES)).drop("url")
