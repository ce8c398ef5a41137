"""Byte-level BPE over texts of any length.

Texts up to a chunk are encoded as they are. Longer ones are cut into overlapping
chunks that are split into pre-tokens in parallel. A scan that starts in the middle
of a text may be wrong at first, but once it agrees with the scan before it on one
boundary, it agrees on all later ones; the text is cut there, and the pieces are
encoded in parallel. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpulse.llm.storage import Workspace

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
_SPLIT = regex.compile(PATTERN)


def load_ranks(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> dict[bytes, int]:
    """Token ranks from a file in ``folder``, by default the one in the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> tiktoken.Encoding:
    """One encoder for all batches of a task."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})


def boundaries(text: str, low: int, high: int) -> list[int]:
    """Starts of the text's pre-tokens in ``low`` .. ``high``, scanning from its beginning."""
    return [match.start() for match in _SPLIT.finditer(text) if low <= match.start() < high]


def cut_points(text: str, heads: list[list[int]], tails: list[list[int]]) -> list[int]:
    """First boundary that each chunk shares with the one before.

    Where two chunks share none, as within a long word, the text is scanned on from
    the last cut until a boundary agrees with a later chunk's.
    """
    owner = {place: k for k, head in enumerate(heads) for place in head}
    cuts, chunk = [0], 0
    while chunk + 1 < len(heads):
        cut = min(set(tails[chunk]).intersection(heads[chunk + 1]), default=None)
        if cut is None:
            cut = next((m.start() for m in _SPLIT.finditer(text, cuts[-1]) if owner.get(m.start(), 0) > chunk), None)
        if cut is None:
            break
        cuts.append(cut)
        chunk = owner[cut]
    return cuts[1:]


def encode(docs: DataFrame, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, as ``ids`` beside the id column.

    The ids are those of encoding the text in one go without special tokens. Null
    and empty texts have none. One row per input row; other columns are ignored.
    A word longer than an overlap may join the chunks that it touches into one piece.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            text = batch.schema.get_field_index("text")
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [encoder.encode_to_numpy(x.as_py(), disallowed_special=()).astype(np.int32) for x in part.column(text)]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                columns = [c for i, c in enumerate(part.columns) if i != text] + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))]
                yield pa.RecordBatch.from_arrays(columns, [n for n in part.schema.names if n != "text"] + ["ids"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                starts = range(0, len(text), chunk)
                for at in range(0, len(starts), 64):
                    group = starts[at : at + 64]
                    columns = [pa.array([row] * len(group)), pa.array([s // chunk for s in group]), pa.array([text[s : s + chunk + overlap] for s in group])]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "part", "text"])

    def scans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(boundaries(text.as_py(), 0, chunk + overlap), part.as_py() * chunk) for part, text in zip(batch.column(1), batch.column(2), strict=True)]
            head = [[start + x for x in places if x < overlap] for places, start in found]
            tail = [[start + x for x in places if x >= chunk] for places, start in found]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(head, kind), pa.array(tail, kind)], ["row", "part", "head", "tail"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, found in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                cuts = [0, *cut_points(text, [x["head"] for x in found], [x["tail"] for x in found]), len(text)]
                for k, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    yield pa.RecordBatch.from_arrays([pa.array([row]), pa.array([k]), pa.array([text[start:stop]])], ["row", "part", "text"])

    id_type = rows.schema["id"].dataType.simpleString()
    short = rows.where(F.length("text") <= chunk).mapInArrow(tokens, f"id {id_type}, ids array<int>")
    space = Workspace(spark, "encoding")
    long = space.keep(rows.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long")
    found = long.select("row", "text").mapInArrow(chunks, "row long, part long, text string").repartition("row", "part")
    found = found.mapInArrow(scans, "row long, part long, head array<long>, tail array<long>")
    found = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "head", "tail"))).alias("found"))
    cut = long.join(found, "row").select("row", "text", "found").mapInArrow(pieces, "row long, part long, text string").repartition("row", "part")
    joined = cut.mapInArrow(tokens, "row long, part long, ids array<int>").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    whole = long.select("row", "id").join(joined, "row").select("id", F.flatten("parts.ids").alias("ids"))
    return short.union(whole).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                data = [None if ids.as_py() is None else encoder.decode_bytes(ids.values.to_numpy().tolist()) for ids in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
