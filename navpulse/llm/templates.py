"""Benchmark leaks found through templates, so that re-parameterised questions count too.

A text's template has typed placeholders for its numbers, names and units. Runs
of template words from the benchmark are looked up in every document. Where
enough of an item's runs appear, the placeholders' values are compared: a copy
has the item's own values, a re-parameterised question has other values, used
consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.llm.columns import BLANK_RUN, with_values
from navpulse.llm.storage import Workspace

WINDOW_WORDS = 8
ORDINARY_WORDS = 3
# Units that become a placeholder when they follow a number.
UNITS = (
    "mm", "cm", "m", "km", "inches", "feet", "miles", "meters", "metres", "kilometers", "kilometres", "g", "kg", "grams", "kilograms", "pounds", "ounces",
    "ml", "l", "liters", "litres", "gallons", "s", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "cents", "euros", "percent",
    "degrees",
)


def _values(text: Column) -> Column:
    """The text's words, names marked by ``@``, without punctuation and with one space between them.

    A capitalised word is a name unless a sentence starts with it; quotation marks, brackets and line breaks before it make no difference.
    """
    spaced = F.regexp_replace(text, r"[^\p{L}\p{N},;:).?!]+", " ")
    named = F.regexp_replace(spaced, r"(?<=[\p{L}\p{N},;:)] )(?=\p{Lu})", "@")
    return F.regexp_replace(named, r"[,;:).?!]+", "")


def _template(values: Column) -> Column:
    """Values turned into placeholders: ``#`` for a number, ``%`` for its unit, ``@`` for a name."""
    numbers = F.regexp_replace(values, r"(?<!\S)@?\p{N}+(?!\S)", "#")
    units = F.regexp_replace(numbers, rf"(?<=(?<!\S)# )(?:{'|'.join(UNITS)})(?!\S)", "%")
    return F.lower(F.regexp_replace(units, r"(?<!\S)@\S+", "@"))


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, BLANK_RUN), lambda word: word != "")


def _windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Each run of ``sizes`` template words of ``id``, as a hash with its position.

    A run with few ordinary words, such as a series of numbers, says nothing as a
    template, so its own values are hashed instead.
    """
    values = with_values(texts.select("id", "text"), values=_values(F.col("text")))
    coded = with_values(
        values,
        codes=F.transform(_tokens(_template(F.col("values"))), lambda word: F.xxhash64(word)),
        own=F.split(F.btrim(F.lower(F.translate("values", "@", ""))), " +"),
    )
    marks = "xxhash64('#'), xxhash64('%'), xxhash64('@')"
    runs = []
    for size in sizes:
        of = lambda name: [f"get({name}, at + {k})" for k in range(size)]
        ordinary = " + ".join(f"int({code} NOT IN ({marks}))" for code in of("codes"))
        runs.append(
            f"CASE WHEN at + {size} > size(codes) THEN NULL WHEN {ordinary} >= {min(ORDINARY_WORDS, (size + 1) // 2)}"
            f" THEN xxhash64({size}, {', '.join(of('codes'))}) ELSE xxhash64(-{size}, {', '.join(of('own'))}) END"
        )
    # Runs are hashed after the positions are exploded: compiled code does that, while functions over array elements are interpreted.
    places = coded.where(F.size("codes") > 0).select("id", "codes", "own", F.explode(F.expr("sequence(0, size(codes) - 1)")).alias("at"))
    return places.select("id", "at", F.explode(F.expr(f"array({', '.join(runs)})")).alias("code")).where("code IS NOT NULL")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_percent: int = 50, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that stand in documents, one row per document and item.

    An item counts when ``min_percent`` of its template runs or more stand in the
    document and its placeholders are filled consistently: equal values in the
    item have equal values in the document. Returns the id columns,
    ``matched_percent`` and ``altered`` (true if any value differs from the
    item's). One consistent occurrence is enough, wherever else parts of the item
    stand in the document. Items shorter than a run are looked up as a whole. Null and
    empty texts match nothing; rows that share an id count as one document,
    rows without an id are not reported, and repeated items are reported once. Other columns are ignored.
    """
    space = Workspace(docs.sparkSession, "leaks")
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")

    length = F.least(F.size(_tokens(_template(_values(F.col("text"))))), F.lit(WINDOW_WORDS))
    items = space.keep(items.select("id", "text", length.alias("size")).where("size > 0"), "items")
    sizes = sorted(row.size_ for row in items.select(F.col("size").alias("size_")).distinct().collect()) or [WINDOW_WORDS]
    # After a colon an item's first word is read as a name; both readings are looked up, whatever stands before the item in a document.
    readings = F.explode(F.array("text", F.concat(F.lit(": "), F.regexp_replace("text", f"^{BLANK_RUN}", "")))).alias("text")
    runs = None
    for size in sizes:
        part = _windows(items.where(F.col("size") == size).select("id", readings), [size])
        runs = part if runs is None else runs.union(part)
    runs = space.keep(runs.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "code").distinct(), "item-runs")
    totals = runs.groupBy("item").agg(F.count_distinct("item_at").alias("runs"), (F.max("item_at") + WINDOW_WORDS).alias("reach"))

    hits = space.keep(_windows(texts, sizes).join(runs, "code").select("id", "item", "item_at", "at").distinct(), "hits")
    enough = F.col("found") * 100 >= F.col("runs") * min_percent
    likely = hits.groupBy("id", "item").agg(F.count_distinct("item_at").alias("found")).join(totals, "item").where(enough).drop("found")
    # An item may stand in a document several times, and its runs may recur within it. Places are therefore read together
    # in several ways: those of one exact alignment, those of neighbouring alignments (for copies with words put in or left
    # out; the two grids overlap by half), and the first place of each run.
    shift = F.col("at") - F.col("item_at")
    placed = hits.join(likely, ["id", "item"]).withColumn("shift", shift)
    placed = placed.withColumn("weight", F.count("*").over(Window.partitionBy("id", "item", "shift")))
    whole = lambda value: F.floor(value).cast("long")
    ways = [(0, F.col("shift").cast("long"), "weight"), (1, whole(F.col("shift") / F.col("reach")), "weight"),
            (2, whole(F.col("shift") / F.col("reach") + 0.5), "weight"), (3, F.lit(0).cast("long"), F.lit(0).cast("long"))]
    ways = F.inline(F.array(*[F.struct(F.lit(way).alias("way"), part.alias("part"), (F.col(rank) if isinstance(rank, str) else rank).alias("rank")) for way, part, rank in ways]))
    best = placed.select("id", "item", "runs", "item_at", "at", ways).groupBy("id", "item", "runs", "way", "part", "item_at").agg(F.max_by("at", F.struct("rank", -F.col("at"))).alias("at"))
    places = F.sort_array(F.collect_list(F.struct("item_at", "at"))).alias("places")
    readings = best.groupBy("id", "item", "runs", "way", "part").agg(F.count("*").alias("found"), places).where(enough)
    pairs = readings.groupBy("id", "item", "runs").agg(F.collect_set(F.struct("found", "places")).alias("readings"))
    pairs = space.keep(pairs, "pairs")

    in_doc = texts.join(pairs.select("id").distinct(), "id", "left_semi").select(F.col("id"), _tokens(_values(F.col("text"))).alias("doc_words"))
    in_item = items.select(F.col("id").alias("item"), _tokens(_values(F.col("text"))).alias("item_words"), _tokens(_template(_values(F.col("text")))).alias("kinds"), "size")
    both = with_values(pairs.join(in_item, "item").join(in_doc, "id"), words=F.struct("doc_words", "item_words", "kinds"))
    # The first word is compared where the document has it as a name.
    tried = F.expr(
        "transform(readings, r -> struct(r.found AS found, array_distinct(flatten(transform(r.places, p -> transform(filter(sequence(0, size - 1),"
        " k -> get(words.kinds, p.item_at + k) IN ('#', '@', '%') OR (p.item_at + k = 0 AND startswith(get(words.doc_words, p.at), '@'))),"
        " k -> struct(ltrim('@', get(words.item_words, p.item_at + k)) AS own, ltrim('@', get(words.doc_words, p.at + k)) AS other))))) AS slots))"
    )
    judged = both.select("id", "item", "runs", F.inline(tried))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.own")))
    altered = F.exists("slots", lambda slot: ~slot["own"].eqNullSafe(slot["other"]))
    found = judged.where(consistent).groupBy("id", "item").agg(F.max(F.floor(F.col("found") * 100 / F.col("runs"))).alias("matched_percent"), F.min(altered).alias("altered"))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), F.col("matched_percent").cast("int").alias("matched_percent"), "altered")
