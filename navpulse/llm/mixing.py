"""Mixing sources of text to target weights, by a reproducible draw of whole documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.llm.columns import words_of
from navpulse.llm.storage import Workspace

MAX_EPOCHS = 3
_KEY_BITS = 53


def target_sizes(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources``, which has ``source``, ``weight`` and ``source_size``.

    All sizes together are shared out by weight. A target stops at ``max_epochs``
    times its source's size, and what is over goes to the others by weight, again
    and again until no target is above. Only sums over all sources reach the driver.
    A source with a null, zero or negative weight gets nothing, and neither does an empty one.
    """
    weight, most = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)), max_epochs * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, n_full = F.lit(False), None
    while True:
        sums = sources.agg(F.count_if(full), F.coalesce(F.sum(F.when(full, most)), F.lit(0)), F.sum(F.when(~full, weight))).first()
        if not sums[2]:  # every weighted source is used up
            return sources.withColumn("target", F.when(weight > 0, most).otherwise(0).cast("double"))
        rate = (total - sums[1]) / sums[2]
        if sums[0] == n_full:
            return sources.withColumn("target", F.least(most.cast("double"), weight * rate))
        full, n_full = weight * rate > most, sums[0]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    space: Workspace,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How many words of every document the mix takes, so that each source meets its target.

    ``weights`` has ``source`` and ``weight``, one row per source; a null source is
    one of its own. A document's size is its number of words. Documents get a random
    key from a hash of the seed, id and text and are sorted by it within their source. A
    document's place is the number of words before it: words of earlier key ranges
    plus those before it in its own range. With the target as budget, every
    document is taken as often as the budget holds the whole source, and once more
    up to the place where the rest runs out; there the last document is cut, so
    that each source gives exactly its target, rounded to words.

    Returns the id, ``source``, ``size``, ``source_size``, ``target`` and ``taken``,
    one row per input row. The same rows give the same mix, however they are stored.
    Documents without text have size 0 and give nothing. Rows equal in id, source and text
    are drawn one after the other. Other columns of ``docs`` are not used.
    """
    source, text = F.col(source_col).alias("source"), F.col(text_col)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), text), 64 - _KEY_BITS).alias("key")
    sized = space.keep(docs.select(F.col(id_col).alias("id"), source, F.size(words_of(text)).cast("long").alias("size"), key), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = sizes["source"].eqNullSafe(weights["source"])
    targets = target_sizes(space.keep(sizes.join(weights, same, "left").select(sizes["source"], "source_size", "weight"), "sources"), max_epochs)

    # As many key ranges in a source as rows in a range, so neither list grows with the table.
    ranges = math.isqrt(sized.count()) + 1
    placed = sized.withColumn("range", F.floor(F.col("key") / F.lit(2.0**_KEY_BITS) * ranges))
    starts = placed.groupBy("source", "range").agg(F.sum("size").alias("words")).alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
    before = F.sum("words").over(Window.partitionBy("s.source").orderBy("range")) - F.col("words")
    starts = starts.select(F.col("s.source").alias("of"), F.col("range").alias("at"), before.alias("before"), "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = placed.repartitionByRange("source", "range").withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    found = ordered.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    return found.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", _taken(F.col("before") + F.col("inside")).alias("taken"))


def _taken(place: Column) -> Column:
    """Words taken of a document that has ``place`` words of its source before it."""
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - place))).cast("long")
