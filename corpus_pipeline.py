"""Training-text pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read again before the next stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpulse.llm import bpe, language, line_dups, near_dups, templates
from navpulse.llm.queries import held_out
from navpulse.llm.storage import Workspace
from navpulse.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a number of their own in ``__row``, in order of their ids, which may be missing or repeated."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id())
    return Workspace(spark, "numbered").keep(rows, "documents")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Numbered documents that are not among ``rows``, without their numbers."""
    return docs.join(rows.select("__row").distinct(), "__row", "left_anti").drop("__row")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in each document's language from its text; documents without readable text go."""
    network = language.learn_languages(docs.where(~held_out()))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = language.detect_language(whole, network, "doc").where(F.col("lang_pred") != language.UNKNOWN)
    return found.select("doc.*", "lang_pred").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that stand in an earlier document; documents with nothing left go."""
    rows = _numbered(spark, docs)
    found = line_dups.drop_repeated_lines(rows, "__row").where((F.col("n_removed") < F.col("n_lines")) | (F.col("n_lines") == 0))
    cleaned = rows.join(found.select("__row", F.col("text").alias("__text")), "__row")
    return cleaned.withColumns({"text": F.col("__text"), "n_chars": F.length("__text").cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _numbered(spark, docs)
    return _without(rows, near_dups.near_duplicates(rows, id_col="__row").where("NOT kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    # Rows of the same id and text share their fate, so a hash names them without storing the documents again.
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return _without(rows, templates.find_leaks(rows, read_table(spark, folder, "benchmark"), id_col="__row"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode(docs, bpe.load_ranks())


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last stage's result."""
    space = Workspace(spark, "pipeline")
    docs, before = read_table(spark, folder, "documents"), None
    for i, (_, stage) in enumerate(STAGES):
        docs = space.keep(stage(spark, docs, folder), f"stage-{i}")
        if before:
            space.drop(before)
        before = f"stage-{i}"
    return docs
