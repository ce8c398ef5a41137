"""Merkle manifest of a dataset: one root digest, and for every document a witness that leads to it.

Leaves are appended in order. Every open subtree keeps the witnesses of its leaves
as far as they are known; when the last sibling of a run is complete, the run
closes, all witnesses in it grow by one step, and the parent joins the run above.
Blocks of consecutive leaves are appended in parallel, and their roots are the
leaves of the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navpulse.functions.numbering import number_rows
from navpulse.llm.storage import Workspace

RUN = 3  # consecutive nodes under one parent
HEIGHT = 7
BLOCK = RUN**HEIGHT

_STEP = T.ArrayType(T.StructType([T.StructField("before", T.BinaryType()), T.StructField("after", T.BinaryType())]))


def leaf_digest(*columns: str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, a null as ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root, as hexadecimal text, that a leaf's digest and its witness lead to."""
    return F.aggregate(witness, hex_text(leaf), lambda node, step: F.sha2(F.concat(hex_text(step.before), node, hex_text(step.after)), 256))


def sibling_text(witness: Column) -> Column:
    """All sibling digests of a witness as hexadecimal text, from the leaf up."""
    return F.array_join(F.transform(witness, lambda step: F.concat(hex_text(step.before), hex_text(step.after))), "")


class OpenTree:
    """A tree that leaves are appended to; a node is a digest and the range of leaves below it."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[bytes, bytes]]] = []
        self._open: list[list[tuple[bytes, int, int]]] = [[]]

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._place(0, (digest, len(self.witnesses) - 1, len(self.witnesses)))

    def _place(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append(node)
        if len(self._open[level]) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = (b"".join(digests[:i]), b"".join(digests[i + 1 :]))
            for witness in self.witnesses[first:end]:
                witness.append(step)
        parent = hashlib.sha256(b"".join(digests).hex().encode()).digest()
        self._place(level + 1, (parent, run[0][1], run[-1][2]))

    def finish(self, height: int = 0) -> bytes:
        """Close all open runs; the root stands ``height`` levels above the leaves at least."""
        level = 0
        while True:
            if len(self._open[level]) == 1 and level >= height and not any(self._open[level + 1 :]):
                return self._open[level][0][0]
            if self._open[level]:
                self._close(level)
            level += 1


def _append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the leaves of each block, which come together and in order."""
    slices, tree, alone = [], OpenTree(), True

    def finished() -> pa.RecordBatch:
        top = tree.finish(0 if alone else HEIGHT)
        rows = pa.Table.from_batches(slices).combine_chunks()
        steps = [step for witness in tree.witnesses for step in witness]
        ends = [0]
        for witness in tree.witnesses:
            ends.append(ends[-1] + len(witness))
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.binary()) for i in (0, 1)], ["before", "after"])
        rows = rows.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)).append_column("top", pa.array([top] * len(rows), pa.binary()))
        return rows.to_batches()[0]

    for batch in batches:
        start = 0
        positions, digests, single = (batch.column(c).to_pylist() for c in ("position", "digest", "alone"))
        for i, position in enumerate(positions):
            if position % BLOCK == 0:
                if i > start:
                    slices.append(batch.slice(start, i - start))
                if slices:
                    yield finished()
                slices, tree, start, alone = [], OpenTree(), i, single[i]
            tree.append(digests[i])
        slices.append(batch.slice(start))
    if slices:
        yield finished()


def _fold(nodes: DataFrame) -> DataFrame:
    """Add to numbered nodes their witness inside their block, and the block's root as ``top``.

    ``alone`` says whether the node's tree has no other block; only then may the root stand lower.
    """
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", _STEP), T.StructField("top", T.BinaryType())])
    dealt = nodes.repartition("tree", F.floor(F.col("position") / BLOCK)).sortWithinPartitions("tree", "position")
    return dealt.mapInArrow(_append_blocks, schema)


def _sized(nodes: DataFrame) -> DataFrame:
    """Say of each node whether its tree fits into one block."""
    sizes = nodes.groupBy(F.col("tree").alias("of")).agg((F.max("position") < BLOCK).alias("alone"))
    return nodes.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).drop("of")


def append_documents(
    docs: DataFrame,
    space: Workspace,
    stored: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
) -> DataFrame:
    """Leaves of ``docs`` with their witnesses inside blocks, after those of ``stored`` if given.

    Each source is a tree of its own, with its documents in order of their ids (missing
    ids first, repeated ones by digest). ``stored`` is what an earlier call returned: new documents
    stand behind all of its own, and only the last, unfinished block of each source is built anew. Columns:
    the id as ``id``, ``tree`` (the source), ``position`` from 0, ``digest``, ``alone``, ``witness``, ``top``.
    """
    leaves = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("tree"), leaf_digest(*fields).alias("digest"))
    order = [F.col("id").asc_nulls_first(), F.col("digest")]
    numbered = number_rows(leaves, order, "position", within=["tree"], total="n", keep=lambda df: space.keep(df, "leaves"))
    nodes = numbered.select("id", "tree", (F.col("position") - 1).alias("position"), "digest", (F.col("n") <= BLOCK).alias("alone"))
    if stored is None:
        return space.keep(_fold(nodes), "blocks")
    ends = stored.groupBy(F.col("tree").alias("of")).agg((F.max("position") + 1).alias("end"))
    known = F.col("tree").eqNullSafe(F.col("of"))
    shifted = nodes.join(ends, known, "left").withColumn("position", F.col("position") + F.coalesce("end", F.lit(0)))
    placed = stored.join(ends, known).withColumn("unfinished", F.col("position") >= F.col("end") - F.col("end") % BLOCK)
    again = placed.where("unfinished").select("id", "tree", "position", "digest")
    folded = _fold(_sized(again.unionByName(shifted.select("id", "tree", "position", "digest"))).select(*nodes.columns))
    return space.keep(placed.where("NOT unfinished").select(*stored.columns).unionByName(folded), "blocks")


def _climb(blocks: DataFrame, space: Workspace, name: str, at_top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Extend witnesses from the roots of blocks to the roots of their trees.

    Block roots are appended like leaves until every tree has one block; ``at_top``
    completes those rows, and all rows below take over the witness, ``subroot`` and ``root`` of their block.
    """
    block = F.floor(F.col("position") / BLOCK)
    tops = blocks.where(F.col("position") % BLOCK == 0).select("tree", block.alias("position"), F.col("top").alias("digest"))
    if not tops.agg(F.max("position")).first()[0]:
        return at_top(blocks)
    above = _climb(space.keep(_fold(_sized(tops)), f"{name}-up"), space, f"{name}-up", at_top)
    above = above.select(F.col("tree").alias("of"), F.col("position").alias("block"), F.col("witness").alias("more"), "subroot", "root")
    found = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (block == F.col("block")))
    return found.withColumn("witness", F.concat("witness", "more")).drop("of", "block", "more")


def complete_manifest(blocks: DataFrame, space: Workspace) -> DataFrame:
    """The manifest of all appended documents: ``id``, ``source``, ``position``, ``leaf``, ``witness``, ``subroot``, ``root``.

    Sources are the leaves of one last tree, in order of their names with a missing name first. An empty dataset has an empty manifest.
    """

    def across(rows: DataFrame) -> DataFrame:
        subroots = rows.where("position = 0").select("tree", F.col("top").alias("digest"))
        ordered = number_rows(subroots, [F.col("tree").asc_nulls_first()], "position", total="n", keep=lambda df: space.keep(df, "sources"))
        nodes = ordered.select(F.col("tree").alias("member"), F.lit(0).alias("tree"), (F.col("position") - 1).alias("position"), "digest", (F.col("n") <= BLOCK).alias("alone"))
        whole = _climb(space.keep(_fold(nodes), "roots"), space, "roots", lambda top: top.withColumns({"subroot": F.col("top"), "root": F.col("top")}))
        whole = whole.select("member", F.col("witness").alias("more"), "root")
        found = rows.join(whole, F.col("tree").eqNullSafe(F.col("member"))).withColumn("witness", F.concat("witness", "more"))
        return found.withColumn("subroot", F.col("top")).drop("member", "more")

    done = _climb(blocks, space, "blocks", across)
    return done.select("id", F.col("tree").alias("source"), "position", F.col("digest").alias("leaf"), "witness", "subroot", "root")


def verify_documents(
    manifest: DataFrame,
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
) -> DataFrame:
    """Check documents against a manifest: one row per document that the manifest has, by id and source.

    Adds ``folded_root``, the root that the document as it is now leads to, and
    ``verified``, whether that is the manifest's root. Of entries that share id and source, the first one counts.
    """
    entry = F.struct("position", "leaf", "witness", "subroot", "root")
    entries = manifest.groupBy("id", "source").agg(F.min_by(entry, "position").alias("entry"))
    now = docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("of"), leaf_digest(*fields).alias("now"))
    found = now.join(entries, F.col("doc").eqNullSafe(F.col("id")) & F.col("of").eqNullSafe(F.col("source")))
    folded = found.select("id", "source", "entry.*", folded_root(F.col("now"), F.col("entry.witness")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == hex_text(F.col("root")))
