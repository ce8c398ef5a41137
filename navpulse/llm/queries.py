"""Jobs of the text operators over the tables ``documents``, ``pages``, ``benchmark`` and ``conversations``.

Each takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpulse.functions.numbering import number_rows
from navpulse.llm import archives, bpe, chat, language, line_dups, mixing, near_dups, quality_rules, repeats, templates, url_rules
from navpulse.llm.storage import Workspace
from navpulse.sources.tables import read_table

# Verdict and expression of the crawl's URL rules.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
SIMILAR_PERCENT = 85


def held_out() -> F.Column:
    """A third of all documents, by checksum of the id, that language training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, predicted from its text, with the held-out third marked."""
    docs = read_table(spark, folder, "documents")
    network = language.learn_languages(docs.where(~held_out()))
    return language.detect_language(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_dups.near_duplicates(read_table(spark, folder, "documents"), SIMILAR_PERCENT)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, re-parameterised ones included."""
    return templates.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of every page's URL."""
    return url_rules.url_verdicts(read_table(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations repaired to legal turn order and rendered, one row per turn."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_lines")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three lines that stand in an earlier one."""
    return line_dups.drop_repeated_lines(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages, written to packaged web archives and read back from them."""
    written = archives.write_archives(read_table(spark, folder, "pages"), Workspace(spark, "archives"))
    records = archives.read_archives(written)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    ranks = bpe.load_ranks()
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes of every document; sources in order of their names weigh 1, 2, 3 and again 1, 2, 3."""
    docs, space = read_table(spark, folder, "documents"), Workspace(spark, "mix")
    names = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place", keep=lambda df: space.keep(df, "names"))
    weights = names.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))
    return mixing.mix_sources(docs, weights, space)
