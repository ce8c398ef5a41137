"""Removal of passages of three lines or more that already stand earlier in a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpulse.llm.columns import BLANKS, with_values
from navpulse.llm.storage import Workspace

WINDOW_LINES = 3


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove later occurrences of every run of three lines, over all documents.

    Lines are compared without surrounding blanks, and blank lines are skipped
    over. Windows of three consecutive lines overlap; where one stood before, in
    order of id and position, all its lines go. A removed line always has an equal
    line earlier that stays. Returns one row per input row: the id column, ``n_lines`` (with text),
    ``n_removed`` and ``text`` without the removed lines. Texts of fewer than three
    lines, null and empty texts stay as they are. Rows that share an id count as
    one place, so they keep each other's lines. Other columns are ignored.
    """
    space = Workspace(docs.sparkSession, "line-windows")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    codes = F.transform(F.filter(F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS))), lambda x: x != ""), lambda x: F.xxhash64(x))
    hashes = with_values(rows.select("id", codes.alias("codes")).where(F.size("codes") >= WINDOW_LINES), lines=F.col("codes"))
    window = ", ".join(f"get(lines, i + {k})" for k in range(WINDOW_LINES))
    windows = hashes.select("id", F.posexplode(F.expr(f"transform(sequence(0, size(lines) - {WINDOW_LINES}), i -> xxhash64({window}))")).alias("at", "code"))
    windows = space.keep(windows, "windows")
    first = windows.groupBy("code").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").select("code", "first")
    first = space.keep(first, "repeated")
    later = windows.join(first, "code").where(~F.struct("id", "at").eqNullSafe(F.col("first")))
    covered = later.groupBy(F.col("id").alias("of")).agg(F.sort_array(F.collect_set("at")).alias("starts"))
    joined = rows.join(covered, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "starts")

    joined = with_values(joined, lines=F.split("text", "\n"))
    # For each line, how many lines with text stand before it; blank lines get -1.
    filled = F.transform("lines", lambda x: (F.btrim(x, F.lit(BLANKS)) != "").cast("int"))
    joined = with_values(joined, filled=filled, n_lines=F.coalesce(F.aggregate(filled, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"))
    marked = joined.where("starts IS NOT NULL")
    gone = F.expr(f"array_distinct(flatten(transform(starts, s -> sequence(s, s + {WINDOW_LINES - 1}))))")
    marked = with_values(marked, gone=gone, places=F.expr("filter(transform(filled, (x, i) -> CASE WHEN x = 1 THEN i END), x -> x IS NOT NULL)"))
    marked = with_values(marked, drop=F.expr("transform(gone, g -> get(places, g))"))
    kept = F.expr("array_except(sequence(0, size(lines) - 1), drop)")
    marked = with_values(marked, kept=kept)
    cleaned = marked.select("id", "n_lines", F.size("gone").cast("long").alias("n_removed"), F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("text"))
    whole = joined.where("starts IS NULL").select("id", "n_lines", F.lit(0).cast("long").alias("n_removed"), "text")
    return whole.union(cleaned).withColumnRenamed("id", id_col)
