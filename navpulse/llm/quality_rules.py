"""Line-first quality rules: clean a document by lines, then judge what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navpulse.llm.columns import BLANKS, with_values, words_of

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
# Phrases of page furniture, matched in lower-cased lines.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "click here", "sign up",
    "subscribe to", "our newsletter", "enable javascript", "skip to content", "read more", "share this", "lorem ipsum",
)
# Marks that end a sentence, a heading or a quotation, in several scripts.
CLOSING = r"""[.!?:;…"'”’)\]。！？：；」』）।॥؟۔։።]\s*\z"""
# Scripts that write no spaces between words; eight of their letters are more than a stub.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
STUB_LETTERS = 8


def line_failures(line: Column) -> Column:
    """The first rule a line breaks, or null.

    ``navigation``: a menu, with a separator for every four words or fewer.
    ``boilerplate``: phrases of page furniture make up a third of the line.
    ``punctuation``: symbols make up a twentieth of the line, or it has no letter, or
    it is a stub of at most three words without closing punctuation.
    """
    n_words = F.size(F.split(F.btrim(line, F.lit(BLANKS)), " "))
    separators = F.regexp_count(line, F.lit(r"(?<!\S)[|›»•·](?!\S)"))
    symbols = F.length(line) - F.length(F.regexp_replace(line, f"[{SYMBOLS}]+", ""))
    stub = (n_words <= 3) & ~line.rlike(CLOSING) & (F.regexp_count(line, F.lit(UNSPACED)) < STUB_LETTERS)
    phrases = "|".join(BOILERPLATE)
    furniture = F.lower(line).rlike(phrases) & (F.length(F.regexp_replace(F.lower(line), phrases, "")) * 3 <= F.length(line) * 2)
    return (
        F.when((separators >= 2) & (separators * 5 >= n_words), "navigation")
        .when(furniture, "boilerplate")
        .when((symbols * 20 >= F.length(line)) | ~line.rlike(r"\p{L}") | stub, "punctuation")
    )


def judge_quality(docs: DataFrame, max_lost_percent: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, verdicts and cleaned text of every document.

    Base counts: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier line)
    and ``n_repeat_words`` (words in five-word windows found twice or more).
    ``base_failed``: fewer than ten words, or over a fifth of them repeated.
    Then lines that break a rule are removed; ``kept`` is false if the base rules
    failed or the lines took over ``max_lost_percent`` of the characters.
    ``clean_text`` is the text without those lines. Null counts as empty text.
    One row per input row; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = with_values(rows, words=words_of(F.col("text")), lines=F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    rows = with_values(
        rows,
        codes=F.transform("words", lambda word: F.xxhash64(word)),
        failures=F.transform("lines", line_failures),
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    ).drop("words")
    window = ", ".join(f"get(codes, i + {k})" for k in range(WINDOW_WORDS))
    windows = F.expr(f"CASE WHEN n_words < {WINDOW_WORDS} THEN array() ELSE transform(sequence(0, size(codes) - {WINDOW_WORDS}), i -> xxhash64({window})) END")
    rows = with_values(rows, windows=windows.cast("array<bigint>")).drop("codes")
    # Only texts that repeat a window have to find out which.
    placed = F.expr("CASE WHEN size(array_distinct(windows)) < size(windows) THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END")
    rows = with_values(rows, placed=placed).drop("windows")
    again = F.expr("sort_array(transform(filter(placed, (x, k) -> x.h = get(placed, k - 1).h OR x.h = get(placed, k + 1).h), x -> x.i))")
    rows = with_values(rows, again=again).drop("placed")
    covered = F.expr(f"aggregate(transform(again, (p, k) -> least({WINDOW_WORDS}, coalesce(get(again, k + 1) - p, {WINDOW_WORDS}))), 0L, (total, x) -> total + x)")
    good = F.expr("filter(lines, (line, k) -> get(failures, k) IS NULL)")
    rows = with_values(rows, n_repeat_words=F.coalesce(covered, F.lit(0)).cast("long"), good=good)
    rows = with_values(rows, clean_text=F.array_join("good", "\n"), line_chars=F.length(F.array_join("lines", "\n")))
    base_failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    enough = (F.col("line_chars") - F.length("clean_text")) * 100 <= F.col("line_chars") * max_lost_percent
    return rows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & enough).alias("kept"), (F.size("lines") - F.size("good")).cast("long").alias("n_removed_lines"), "clean_text",
    )
