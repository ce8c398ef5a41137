"""Near-duplicate documents by MinHash signatures, confirmed on full shingle sets.

First, an LSH forest: every distinct shingle set is sorted into several orders of
its signature. Sets with the longest common prefixes stand next to each other there, so in a
crowded region only sets that agree in many positions meet. That joins most of every
group. What is left is settled exactly: sets that share the first positions of any order
with a set of another group are looked up by their rarest shingles, of which two
linked sets always share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navpulse.llm.components import connected_components
from navpulse.llm.shingles import mix64, shingle_sets, signature
from navpulse.llm.storage import Workspace

SHINGLE_WORDS = 5
HASHES = 128
SELECTIONS = 32
MAX_WIDTH = 3
ORDERS = 8  # sorted orders; the other selections only tell which sets may be linked
DEEPER = 4  # positions that follow a selection in its order
BLOCK_SETS = 128

_SEEDS = np.random.default_rng(20240229)
_MULTIPLIERS = _SEEDS.integers(1, 1 << 32, size=HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SELECTIONS = np.stack([_SEEDS.permutation(HASHES)[: MAX_WIDTH + DEEPER] for _ in range(SELECTIONS)])
# Four bits of every signature position, from which the similarity of two sets is estimated.
_SAMPLE_BYTES = HASHES // 2


def selection_width(ratio: float) -> int:
    """Positions per selection, as many as still bring sets of similarity ``ratio`` together."""
    return max((width for width in range(1, MAX_WIDTH + 1) if (1 - ratio**width) ** SELECTIONS < 1e-6), default=1)


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary Arrow column from a two-dimensional array of bytes."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _lists(values: np.ndarray) -> pa.Array:
    """A column of lists from a matrix."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64).ravel()))


def _runs(labels: np.ndarray, width: int) -> np.ndarray:
    """For each signature, the codes of the runs it belongs to, one per selection."""
    codes = np.empty((len(labels), SELECTIONS), dtype=np.uint64)
    for i, positions in enumerate(_SELECTIONS):
        code = np.full(len(labels), i + 1, dtype=np.uint64)
        for position in positions[:width]:
            code = mix64((code << np.uint64(16)) + labels[:, position])
        codes[:, i] = code
    return codes


def _paths(labels: np.ndarray) -> np.ndarray:
    """For each signature and order, the labels that follow the run, the first one in the highest bits."""
    paths = np.zeros((len(labels), ORDERS), dtype=np.uint64)
    for i, positions in enumerate(_SELECTIONS[:ORDERS]):
        for position in positions[MAX_WIDTH:]:
            paths[:, i] = (paths[:, i] << np.uint64(16)) + labels[:, position]
    return paths


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, labels = [], [], []
            for values in shingle_sets(batch.column(1).to_pylist(), SHINGLE_WORDS):
                sizes.append(len(values))
                prints.append((values.sum(dtype=np.uint64), mix64(values).sum(dtype=np.uint64)))
                labels.append(signature(values, _MULTIPLIERS))
            if sizes:
                short = (np.stack(labels) * np.uint32(0x85EBCA6B)) >> np.uint32(16)
                bits = (short & 15).astype(np.uint8)
                prints, short = np.array(prints, dtype=np.uint64).astype(np.int64), short.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                     _lists(_runs(short, width)), _lists(_paths(short)), _binary(bits[:, ::2] << 4 | bits[:, 1::2])],
                    ["id", "n", "print_1", "print_2", "runs", "paths", "sample"],
                )

    return sketch


def alike_pairs(cell: np.ndarray, size: np.ndarray, sample: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of likely links among rows sorted by ``cell``.

    All rows of a cell are compared. A pair is likely if sizes allow the similarity and
    the signatures agree as often as those of sets just alike enough, but for three
    standard deviations. Each row keeps two such partners: the most similar one, and the one
    that agrees most with the whole cell, as an original does among its copies.
    """
    ratio = percent / 100
    enough = HASHES * ratio - 3 * (HASHES * ratio * (1 - ratio)) ** 0.5
    left, right, alike = [], [], []
    central = np.zeros(len(cell), dtype=np.int64)
    at, step = np.arange(len(cell)), 1
    while len(at := at[: np.searchsorted(at, len(cell) - step)]) and len(at := at[cell[at] == cell[at + step]]):
        small, large = np.minimum(size[at], size[at + step]), np.maximum(size[at], size[at + step])
        found = at[small * 100 >= large * percent]
        differ = sample[found] ^ sample[found + step]
        agree = np.count_nonzero((differ & 15) == 0, axis=1) + np.count_nonzero(differ < 16, axis=1)
        central[found] += agree
        central[found + step] += agree
        close = agree >= enough
        left.append(found[close])
        right.append(found[close] + step)
        alike.append(agree[close])
        step += 1
    if not left:
        return at[:0], at[:0]
    left, right, alike = np.concatenate(left), np.concatenate(right), np.concatenate(alike)
    row, other = np.concatenate((left, right)), np.concatenate((right, left))
    chosen = []
    for rank in (np.concatenate((alike, alike)), central[other]):
        order = np.lexsort((other, -rank, row))
        chosen.append(order[np.flatnonzero(np.diff(row[order], prepend=-1))])
    chosen = np.concatenate(chosen)
    return row[chosen], other[chosen]


def _neighbours(percent: int):
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Likely links in each block of consecutive sets that share a run."""
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                sample = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint8).reshape(-1, _SAMPLE_BYTES)
                rows = [*(batch.column(i).to_numpy() for i in range(3)), sample]
                held = rows if held is None else [np.concatenate(both) for both in zip(held, rows, strict=True)]
            if held is None or not len(held[0]):
                continue
            at, edges = np.arange(len(held[0])), np.concatenate(([0], np.flatnonzero(held[0][1:] != held[0][:-1]) + 1))
            first = (at - edges[np.searchsorted(edges, at, side="right") - 1]) % BLOCK_SETS == 0
            # The last block may go on in the next batch.
            whole = len(at) if batch is None else int(np.flatnonzero(first)[-1])
            _, ids, size, sample = (column[:whole] for column in held)
            held = [column[whole:] for column in held]
            left, right = alike_pairs(np.cumsum(first[:whole]), size, sample, percent)
            pairs = np.unique(np.stack([np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return neighbours


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for at in range(0, len(texts), 256):
            sets = [values.view(np.int64) for values in shingle_sets(texts[at : at + 256], SHINGLE_WORDS)]
            offsets = np.concatenate(([0], np.cumsum([len(values) for values in sets]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([ids[at : at + 256], lists], ["id", "shingles"])


def _forest_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Likely links between neighbours in the sorted orders."""
    entries = F.inline(F.arrays_zip(F.slice("runs", 1, ORDERS).alias("run"), F.col("paths").alias("path")))
    order = ["run", "path", "id"]
    dealt = sets.select("id", "n", "sample", entries).repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.select("run", "id", "n", "sample").mapInArrow(_neighbours(percent), "a long, b long").distinct()


def _undecided(sets: DataFrame) -> DataFrame:
    """Sets that share a run with a set of another group: ``id``, ``n`` and ``group``."""
    runs = sets.select("id", "group", F.explode("runs").alias("run"))
    mixed = runs.groupBy("run").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("run")
    return sets.select("id", "n", "group").join(runs.join(mixed, "run").select("id").distinct(), "id", "left_semi")


def _prefix_pairs(shingles: DataFrame, undecided: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """All pairs of different groups that may be linked, by the rarest shingles of each set.

    Let two sets of n and m shingles be linked if they share s or more. In one common
    order, the first n - s + 1 shingles of the one and the first m - s + 1 of the other then have one
    in common. With rare shingles first, those are mostly the places where copies were
    edited. So a shingle leads to sets of up to a certain size only, and sets are looked up by shingle and class of size.
    """
    tokens = undecided.join(shingles, "id").select("id", "n", "group", F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("id")
    # Shingles that no other set has come first and find nothing.
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "token")) - 1
    placed = tokens.join(shared, "token").withColumn("place", place)
    most = (F.col("n") - F.col("place")) * ((100 + percent) / percent) - F.col("n") + 1e-6
    least = F.col("n") * (percent / 100) - 1e-6
    size_class = lambda size: F.floor(F.log(size) / F.log(F.lit(1.02))).cast("int")
    entries = placed.withColumn("most", most).where(F.col("most") >= least)
    smaller = F.when(F.col("most") >= F.col("n"), F.array(F.struct(F.lit(True).alias("smaller"), size_class(F.col("n")).alias("class")))).otherwise(F.array())
    larger = F.transform(F.sequence(size_class(F.greatest(least, F.lit(1.0))), size_class(F.greatest(F.least("n", "most"), F.lit(1.0)))), lambda c: F.struct(F.lit(False).alias("smaller"), c.alias("class")))
    entries = space.keep(entries.select("id", "n", "group", "token", "most", F.inline(F.concat(smaller, larger))), "entries")
    # Most sets of a frequent shingle may be of one group already, and need not be compared with each other.
    key = ["token", "class"]
    counts = entries.groupBy(*key, "group").agg(F.count("*").alias("rows")).groupBy(*key)
    main = counts.agg(F.max_by("group", "rows").alias("main"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    open_entries = entries.join(main, key).withColumn("in_main", F.col("group") == F.col("main")).drop("main")
    side = lambda smaller, mark: open_entries.where(F.col("smaller") == smaller).select(*key, *[F.col(c).alias(f"{c}_{mark}") for c in ("id", "n", "group", "most", "in_main")])
    fits = "n_a <= n_b AND n_b <= most_a AND n_a <= most_b AND group_a <> group_b"
    found = [side(True, "a").where(mine).join(side(False, "b").where(theirs), key).where(fits) for mine, theirs in (("NOT in_main_a", "true"), ("in_main_a", "NOT in_main_b"))]
    pairs = found[0].unionByName(found[1])
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def _shingles(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    return texts.join(wanted, "id", "left_semi").mapInArrow(_shingle_lists, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    left = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
        .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` of their union or more.

    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (true for that smallest id). Other input columns are ignored, so
    their names cannot clash. Null, empty and blank texts have no shingles and
    are linked with nothing. Rows with a null id get a null component unless
    another document has the same shingles; they are kept. Rows that share an id
    count as one document.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = space.keep(
        texts.mapInArrow(_sketch(selection_width(percent / 100)), "id long, n long, print_1 long, print_2 long, runs array<long>, paths array<long>, sample binary"), "sketches"
    )
    # Copies have equal sets: only the smallest id of each set takes part from here on.
    same = ["n", "print_1", "print_2"]
    first = F.min_by(F.struct("id", "runs", "paths", "sample"), "id").alias("first")
    sets = space.keep(sketches.where("n > 0 and id is not null").groupBy(*same).agg(first).select(*same, "first.*"), "sets")

    near = space.keep(_forest_pairs(sets, percent), "near-pairs")
    ends = near.select(F.col("a").alias("id")).union(near.select(F.col("b").alias("id"))).distinct()
    groups = connected_components(_confirmed(near, space.keep(_shingles(texts, ends), "near-shingles"), percent), space, "near-groups")
    space.drop("near-pairs", "near-shingles")

    grouped = sets.join(groups, sets.id == groups.node, "left").withColumn("group", F.coalesce("component", "id"))
    undecided = space.keep(_undecided(grouped), "undecided")
    shingles = space.keep(_shingles(texts, undecided), "far-shingles")
    far = _confirmed(space.keep(_prefix_pairs(shingles, undecided, percent, space), "far-pairs"), shingles, percent)
    groups = connected_components(groups.toDF("a", "b").union(far), space, "groups")
    space.drop("undecided", "entries", "far-pairs", "far-shingles")
    found = sets.join(groups, sets.id == groups.node, "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("id", *same).join(found, same, "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
        )
    )
