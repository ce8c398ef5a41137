"""Removal of long strings that occur more than once in a corpus.

Texts arrive in batches. Each batch is cut into content-defined blocks (see
``blocks``), and its sampled suffixes, sorted by the hash of their seed, form a
sparse suffix array. The index is a logarithmic family of such arrays: a new
array is scanned against all levels and becomes level 0, and two arrays of one
level merge into one of the next, so an entry is rewritten only logarithmically
often. The scans show which blocks repeat as a whole, which are unique, and which share a
seed with other text; only the last are cut again, with a longer seed, until a
seed is as long as the strings looked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpulse.llm.blocks import SLICE_BYTES, all_hashes, prefix_sums, sliding_min, substring_hashes
from navpulse.llm.shingles import utf8
from navpulse.llm.storage import Workspace

LENGTH = 200
BATCHES = 3
_FIELDS = "id long, start long, stop long, key long, whole long, inner boolean"


def _cut(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Blocks of the windows that start in the sorted ranges ``starts`` .. ``stops``.

    Returns each block's range, start, stop, key, content hash, and whether a
    seed meets its own copy in it, so that it may repeat strings inside itself.
    """
    sums = prefix_sums(data)
    width = length - seed + 1
    seeds = all_hashes(sums, seed)
    least = sliding_min(seeds, width)
    first = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, starts)
    span = np.searchsorted(starts, first, "right") - 1
    inside = (span >= 0) & (first < stops[span])
    last = np.minimum(np.append(first[1:], len(least)), stops[span])[inside]
    first, span = first[inside], span[inside]
    key = least[first]
    if width == 1:
        inner = last - first > 1
    else:
        edge = np.zeros(width - 1, dtype=np.uint64)
        most = ~sliding_min(~np.concatenate((edge, least, edge)), width)
        anchors = np.flatnonzero(most == seeds)
        close = (seeds[anchors[1:]] == seeds[anchors[:-1]]) & (np.diff(anchors) <= width)
        inner = np.isin(key, seeds[anchors[1:]][close]) if close.any() else np.zeros(len(key), dtype=bool)
    return span, first, last, key, substring_hashes(sums, first, last + length - 1), inner


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int | None, int, bytes]]:
    """Id, offset and bytes of every stretch of text to cut; long ones overlap by a window."""
    for i, doc in enumerate(batch.column(0).to_pylist()):
        data = utf8(batch.column(1)[i].as_py())
        starts, stops = (column[i].values.to_numpy() for column in batch.columns[2:]) if batch.num_columns > 2 else (np.array([0]), np.array([len(data) - length + 1]))
        for start, stop in zip(*map(np.ndarray.tolist, covered_runs(starts, stops)), strict=True):
            for at in range(start, stop, SLICE_BYTES):
                yield doc, at, data[at : min(at + SLICE_BYTES, stop) + length - 1]


def _blocks(length: int, seed: int):
    """Arrow function over id, text and optionally the ranges of window starts to look at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, held = [], 0
            for piece in _pieces(batch, length):
                if group and held + len(piece[2]) > SLICE_BYTES + length:
                    yield _block_batch(group, length, seed)
                    group, held = [], 0
                group.append(piece)
                held += len(piece[2])
            if group:
                yield _block_batch(group, length, seed)

    return run


def _block_batch(group: list[tuple[int | None, int, bytes]], length: int, seed: int) -> pa.RecordBatch:
    ids, offsets, data = zip(*group, strict=True)
    sizes = np.array([len(piece) for piece in data])
    starts = np.cumsum(sizes) - sizes
    span, first, last, key, whole, inner = _cut(np.frombuffer(b"".join(data), dtype=np.uint8), starts, starts + sizes - length + 1, length, seed)
    shift = (np.array(offsets) - starts)[span]
    columns = [pa.array(ids, pa.int64()).take(pa.array(span)), pa.array(first + shift), pa.array(last + shift)]
    columns += [pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(inner)]
    return pa.RecordBatch.from_arrays(columns, ["id", "start", "stop", "key", "whole", "inner"])


def suffix_array(blocks: DataFrame) -> DataFrame:
    """The blocks' sampled suffixes in seed order, with what a scan must know of each seed."""
    return blocks.groupBy("key").agg(
        F.sum(F.col("stop") - F.col("start")).alias("windows"),
        F.count("*").alias("blocks"),
        F.min("whole").alias("low"),
        F.max("whole").alias("high"),
        F.max("inner").alias("inner"),
    ).sortWithinPartitions("key")


def merge_arrays(arrays: DataFrame) -> DataFrame:
    """One sorted array from the rows of several."""
    return arrays.groupBy("key").agg(
        F.sum("windows").alias("windows"), F.sum("blocks").alias("blocks"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("inner").alias("inner")
    ).sortWithinPartitions("key")


def scan_level(array: DataFrame, level: DataFrame) -> DataFrame:
    """Seeds that a new array shares with a level, with what both know of them."""
    new, old = array.alias("new"), level.alias("old")
    both = new.join(old, F.col("new.key") == F.col("old.key"))
    return both.select(
        "new.key", (F.col("new.windows") + F.col("old.windows")).alias("windows"), (F.col("new.blocks") + F.col("old.blocks")).alias("blocks"),
        F.least("new.low", "old.low").alias("low"), F.greatest("new.high", "old.high").alias("high"), (F.col("new.inner") | F.col("old.inner")).alias("inner"),
    )


class SuffixIndex:
    """A logarithmic family of suffix arrays, each with its level and table name, largest first.

    ``exact`` says that a seed is as long as the strings looked for, so that two
    windows of one seed are a repeat by themselves.
    """

    def __init__(self, space: Workspace, name: str, exact: bool):
        self.space, self.name, self.exact = space, name, exact
        self.levels: list[tuple[int, str, DataFrame]] = []
        self.matches: list[tuple[str, DataFrame]] = []

    def add(self, blocks: DataFrame) -> None:
        """Scan a batch for seeds that repeat in it or in an earlier batch, and keep its array as a level."""
        self._merge_equal_levels()
        table = f"{self.name}-{len(self.matches)}"
        array = self.space.keep(suffix_array(blocks), table)
        own = array.where("windows > 1" if self.exact else "blocks > 1 or inner")
        found = reduce(DataFrame.unionByName, [scan_level(array, level) for _, _, level in self.levels], own)
        self.matches.append((f"{table}-matches", self.space.keep(found, f"{table}-matches")))
        self.levels.append((0, table, array))

    def _merge_equal_levels(self) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (level, one, left), (_, other, right) = self.levels.pop(), self.levels.pop()
            table = f"{other}-{level + 1}"
            self.levels.append((level + 1, table, self.space.keep(merge_arrays(left.union(right)), table)))
            self.space.drop(one, other)

    def repeated(self) -> DataFrame:
        """Seeds found more than once, with ``settled``: whether all their blocks repeat as a whole.

        The last batch that has a seed meets all earlier ones, so the matches together know all its blocks.
        """
        seeds = reduce(DataFrame.union, [found for _, found in self.matches])
        seeds = seeds if len(self.matches) == 1 else merge_arrays(seeds)
        settled = F.lit(True) if self.exact else (F.col("low") == F.col("high")) & (F.col("blocks") > 1)
        return seeds.select("key", settled.alias("settled"))

    def drop(self) -> None:
        self.space.drop(*[table for _, table, _ in self.levels], *[table for table, _ in self.matches])


def covered_runs(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of positions that non-empty ranges cover."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(stop[order])
    first = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1]))[: len(start)])
    return start[first], reach[np.append(first[1:], len(start))[: len(first)] - 1]


def _without_spans(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lefts, digests, runs = [], [], [], []
            for text, starts, stops in zip(*batch.columns[1:], strict=True):
                data = utf8(text.as_py())
                marks = [np.zeros(0, np.int64) if x.values is None else x.values.to_numpy() for x in (starts, stops)]
                start, stop = covered_runs(marks[0], marks[1] + length - 1)
                edges = [0, *np.stack([start, stop], axis=1).ravel().tolist(), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                sizes.append(len(data))
                lefts.append(left)
                digests.append(hashlib.sha256(left).hexdigest())
                runs.append((start, stop))
            if not sizes:
                continue
            offsets = np.concatenate(([0], np.cumsum([len(start) for start, _ in runs]))).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in zip(*runs, strict=True)], ["start", "stop"])
            removed = np.array(sizes) - np.array([len(left) for left in lefts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed), pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(lefts, pa.binary()), pa.array(digests)],
                ["id", "n_bytes", "n_removed", "spans", "kept", "kept_sha256"],
            )

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes; matches never cross texts, may overlap, and are
    judged on the input. Returns the id column, ``n_bytes``, ``n_removed``,
    ``spans`` (removed byte ranges, end exclusive), ``kept`` (the remaining
    bytes) and ``kept_sha256``. Null, empty and short texts lose nothing. A
    repeated row is a second place where its strings start, so both lose them;
    rows that share an id lose the ranges found for any of them. Other columns
    are ignored.
    """
    space = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    source, marks = texts, None
    seeds = sorted({max(1, length * 32 // 100), max(1, length * 88 // 100), length})
    for step, seed in enumerate(seeds):
        blocks = space.keep(source.mapInArrow(_blocks(length, seed), _FIELDS), f"blocks-{step}")
        index = SuffixIndex(space, f"index-{step}", seed == length)
        for batch in range(batches if step == 0 else 1):
            part = blocks.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch) if step == 0 else blocks
            index.add(part)
        found = space.keep(blocks.select("id", "start", "stop", "key", "whole").join(index.repeated(), "key"), f"found-{step}")
        space.drop(f"blocks-{step}")
        index.drop()
        settled = found.where("settled").select("id", "start", "stop")
        marks = settled if marks is None else marks.union(settled)
        if seed < length:
            copies, rest = _split_copies(found.where("not settled"), space, f"copies-{step}")
            marks = marks.union(copies)
            joined = source.select("id", "text").join(_by_text(rest, "open_id"), F.col("id").eqNullSafe(F.col("open_id")))
            source = space.keep(joined.select("id", "text", "starts", "stops"), f"open-{step}")
    joined = texts.join(_by_text(marks, "marked_id"), F.col("id").eqNullSafe(F.col("marked_id")), "left").select("id", "text", "starts", "stops")
    out = joined.mapInArrow(_without_spans(length), "id long, n_bytes long, n_removed long, spans array<struct<start:long,stop:long>>, kept binary, kept_sha256 string")
    return out.withColumnRenamed("id", id_col)


def _split_copies(blocks: DataFrame, space: Workspace, name: str) -> tuple[DataFrame, DataFrame]:
    """Blocks that have a whole copy, and those to cut again: the unique ones and one of each set of copies."""
    copies = blocks.groupBy("key", "whole").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
    copies = space.keep(copies.where("n > 1").select("key", "whole", "first"), name)
    joined = space.keep(blocks.join(copies, ["key", "whole"], "left").select("id", "start", "stop", "first"), f"{name}-found")
    ranges = joined.select("id", "start", "stop")
    return ranges.where(joined["first"].isNotNull()), ranges.where(joined["first"].isNull() | joined["first"].eqNullSafe(F.struct("id", "start")))


def _by_text(ranges: DataFrame, name: str) -> DataFrame:
    """All ranges of a text in one row; there are at most as many as the text has bytes."""
    spans = F.collect_list(F.struct("start", "stop"))
    return ranges.groupBy(F.col("id").alias(name)).agg(spans.alias("spans")).select(name, F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
