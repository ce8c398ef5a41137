"""Allow and block rules for URLs, matched through hashed host and path expressions.

A rule such as ``example.com/en/`` fits a host and all its subdomains, and every
path that starts with the rule's path. A URL is expanded into its host suffixes
combined with its leading folders, as far as the longest rule reaches. The
expressions meet the rules in an equi-join on short digest prefixes; full
digests, then the rule's whole path, confirm a match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpulse.llm.columns import with_values

PREFIX_DIGITS = 8


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from (verdict, expression) pairs; an expression is a host followed by a path."""
    return spark.createDataFrame(list(rules), "verdict string, rule string")


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The longest fitting rule of every URL and its verdict.

    Returns one row per input row: the id column, ``host`` (lower-cased A-Z),
    ``path``, ``rule`` (null if none fits) and ``verdict`` (``default`` if none
    fits). Equally long rules are ranked by the longer host, then block before
    allow. A null URL or one without ``://`` has an empty host and path. Other
    columns are ignored; repeated rows stay repeated.
    """
    after = F.expr(f"CASE WHEN instr(`{url_col}`, '://') > 0 THEN substring(`{url_col}`, instr(`{url_col}`, '://') + 3) ELSE '' END")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parsed = with_values(pages.select(F.col(id_col).alias("id"), F.coalesce(after, F.lit("")).alias("rest")), raw_host=F.regexp_extract("rest", r"\A[^/?#]*", 0))
    urls = parsed.select(
        "id", F.translate("raw_host", upper, lower).alias("host"),
        F.regexp_extract(F.expr("substring(rest, length(raw_host) + 1)"), r"\A[^?#]*", 0).alias("path"),
    )

    known = rules.select("verdict", "rule", F.regexp_extract("rule", r"\A[^/]*", 0).alias("of_host"), F.regexp_extract("rule", r"(?s)/.*", 0).alias("of_path"))
    known = known.withColumn("digest", F.sha2(F.concat("of_host", F.lit("\n"), F.regexp_extract("of_path", r"(?s)\A.*/", 0)), 256))
    known = known.withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
    labels, folders = known.agg(F.max(F.size(F.split("of_host", r"\."))), F.max(F.size(F.split("of_path", "/")) - 1)).first()

    distinct = urls.select("host", "path").distinct()
    parts = with_values(distinct, names=F.split("host", r"\."), steps=F.split("path", "/", (folders or 0) + 2))
    suffixes = F.expr(f"transform(sequence(1, least(size(names), {labels or 1})), i -> array_join(slice(names, -i, i), '.'))")
    leads = F.expr("transform(sequence(0, size(steps) - 1), i -> CASE WHEN i = 0 THEN '' ELSE concat(array_join(slice(steps, 1, i), '/'), '/') END)")
    expressions = parts.select("host", "path", F.explode(suffixes).alias("suffix"), leads.alias("leads")).select("host", "path", "suffix", F.explode("leads").alias("lead"))
    expressions = expressions.withColumn("full", F.sha2(F.concat("suffix", F.lit("\n"), "lead"), 256)).withColumn("prefix", F.left("full", F.lit(PREFIX_DIGITS)))

    fits = expressions.join(known, "prefix").where((F.col("full") == F.col("digest")) & F.startswith("path", "of_path"))
    order = F.struct(F.length("rule"), F.length("of_host"), F.col("verdict") == "block", "rule", "verdict")
    best = fits.groupBy("host", "path").agg(F.max(order).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
