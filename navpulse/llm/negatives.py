"""Hard negatives for contrastive training: rows that score nearly as high as a positive but carry another label.

Scores are exact integer inner products. Several rows share one multiplication:
their components, shifted to be positive, stand in separate bit fields of one
wide number, so the sum over all components holds one product in every field.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.llm.storage import Workspace

CELL_ROWS = 4_096  # anchors, and other rows, that meet in one group
_CELL_VALUES = 1 << 22
_ROWS_AT_ONCE = 1_024
_DOUBLE_BITS = 53
_WIDE_FIELDS = 16


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row, both matrices of whole numbers.

    A double holds whole numbers of 53 bits exactly, enough for two or more rows of
    ordinary vectors; where one product needs more, Python's own integers carry
    16 rows each. Products beyond 64 bits raise OverflowError.
    """
    anchor_bias, row_bias = -min(int(anchors.min()), 0), -min(int(rows.min()), 0)
    largest = (int(anchors.max()) + anchor_bias) * (int(rows.max()) + row_bias) * anchors.shape[1]
    width = max(1, largest.bit_length())
    kind, whole, fields = (np.float64, np.int64, _DOUBLE_BITS // width) if width <= _DOUBLE_BITS else (object, object, _WIDE_FIELDS)
    anchors, rows = anchors.astype(whole), rows.astype(whole)
    padded = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), dtype=kind)
    padded[: len(rows)] = rows + row_bias
    packed = sum(padded[field::fields] * 2 ** (field * width) for field in range(fields))
    wide = ((anchors + anchor_bias).astype(kind) @ packed.T).astype(whole)
    products = np.empty((len(anchors), len(padded)), dtype=whole)
    for field in range(fields):
        products[:, field::fields] = (wide >> (field * width)) & (2**width - 1)
    # What the shifts have added to each product.
    added = anchor_bias * (rows + row_bias).sum(axis=1)[None, :] + row_bias * anchors.sum(axis=1)[:, None]
    return (products[:, : len(rows)] - added).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor index, row id and score of each anchor's ``k`` best allowed rows, smaller ids first among equals."""
    k = min(k, scores.shape[1])
    ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
    least = np.partition(ranked, -k, axis=1)[:, -k]
    anchor, row = np.nonzero(allowed & (scores >= least[:, None]))
    return _cut(anchor, ids[row], scores[anchor, row], k)


def _cut(anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores, anchor))
    anchor, ids, scores = anchor[order], ids[order], scores[order]
    kept = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
    return anchor[kept], ids[kept], scores[kept]


def _vectors(table: pa.Table, scale: float) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(values.astype(np.float64) * scale).astype(np.int64).reshape(len(table), -1)


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _search(anchors: pa.Table, rows: pa.Table, scale: float, k: int, slots: Callable[[pa.Table, np.ndarray, np.ndarray], list[np.ndarray]], n_slots: int) -> list[tuple[np.ndarray, ...]]:
    """The ``k`` best rows of a cell for every anchor, once for each slot.

    ``slots`` takes the anchors, the labels of some rows and their scores, and says which of them each slot allows.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(anchors) or not len(rows):
        return [(none, none, none)] * n_slots
    found: list[list[tuple[np.ndarray, ...]]] = []
    left, right = _vectors(anchors, scale), _vectors(rows, scale)
    ids, labels = _numbers(rows, "id"), _numbers(rows, "label")
    for at in range(0, len(right), _ROWS_AT_ONCE):
        part = slice(at, at + _ROWS_AT_ONCE)
        scores = packed_products(left, right[part])
        other = _numbers(anchors, "id")[:, None] != ids[None, part]
        found.append([_best(scores, allowed & other, ids[part], k) for allowed in slots(anchors, labels[part], scores)])
    return [_cut(*(np.concatenate(x) for x in zip(*parts)), k) for parts in zip(*found)]


def _meet(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to every block of anchors with every block of rows that have as many components."""
    length = F.size("vector")
    held = F.least(F.lit(CELL_ROWS), F.greatest(F.lit(1), F.floor(F.lit(_CELL_VALUES) / length)))
    across, down = (F.greatest(F.lit(1), F.ceil(n / held)).cast("int") for n in counts)
    left = anchors.select("*", length.alias("length"), F.pmod(F.xxhash64("id"), across).cast("int").alias("across"), F.explode(F.sequence(F.lit(0), down - 1)).alias("down"))
    right = rows.select("*", length.alias("length"), F.explode(F.sequence(F.lit(0), across - 1)).alias("across"), F.pmod(F.xxhash64("id"), down).cast("int").alias("down"))
    cell = ["length", "across", "down"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(function, schema)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    space: Workspace,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The hardest negatives of every anchor, for each of its positives.

    Components become whole numbers, ``floor(scale * x)``, and a score is the exact
    inner product with the anchor; higher scores come first, then smaller ids. An
    anchor's positives are its best ``positives`` other rows of the same label. Negatives
    carry another label and score between ``band`` percent of the positive's score;
    the best ``negatives`` of them are returned, ranked from 1. All anchors meet all
    rows, block by block: once for the positives, once for the negatives.

    Rows without id or label and vectors that are null, empty, or hold a null or
    non-finite component take no part. Of rows with the same id, the one with the
    smallest label, then vector, counts. Vectors of different lengths are never compared.
    Scores that need more than 64 bits fail the job. Other columns are not used. Columns: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    named = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    single = named.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = space.keep(single, "vectors")
    anchors = rows.where("anchor").drop("anchor")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    rows, counts = rows.drop("anchor"), (n_anchors, n_rows)
    low, high = band

    def same_label(group: pa.Table, labels: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
        return [_numbers(group, "label")[:, None] == labels[None, :]]

    def find_positives(group: pa.Table, others: pa.Table) -> pa.Table:
        anchor, ids, scores = _search(group, others, scale, positives, same_label, 1)[0]
        return pa.table({"anchor_id": _numbers(group, "id")[anchor], "positive_id": ids, "positive_score": scores})

    def in_band(group: pa.Table, labels: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
        other = _numbers(group, "label")[:, None] != labels[None, :]
        wanted = _positives(group, positives)[1]
        return [other & (100 * scores >= low * score[:, None]) & (100 * scores <= high * score[:, None]) for score in wanted]

    def find_negatives(group: pa.Table, others: pa.Table) -> pa.Table:
        ids, wanted = _positives(group, positives)
        found = _search(group, others, scale, negatives, in_band, positives)
        parts = [(_numbers(group, "id")[a], ids[slot][a], wanted[slot][a], negative, score) for slot, (a, negative, score) in enumerate(found)]
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], (np.concatenate(x) for x in zip(*parts)))))

    near = _meet(anchors, rows, counts, find_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    slots = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    asking = space.keep(anchors.join(slots, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    hard = _meet(asking, rows, counts, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranks = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _positives(group: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each anchor's positives, one row per place; a missing place has the score -1, which no band holds."""
    ids, scores = np.zeros((k, len(group)), dtype=np.int64), np.full((k, len(group)), -1, dtype=np.int64)
    for i, found in enumerate(group.column("positives").to_pylist()):
        for place, positive in enumerate(found):
            ids[place, i], scores[place, i] = positive["positive_id"], positive["positive_score"]
    return ids, scores
