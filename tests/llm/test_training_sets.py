"""Hard negatives, source mixes and manifests against plain versions on small made-up rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from navpulse.llm import manifest, mixing, negatives
from navpulse.llm.storage import Workspace

VECTORS = "vec_id long, embedding array<double>, label string, anchor_id int"


def plain_negatives(rows, is_anchor, scale=256, positives=5, per_positive=3):
    """Every anchor against every row, one by one."""
    single = {}
    for i, vector, label in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        single[i] = min(single.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(scale * x) for x in vector]) for i, (label, vector) in single.items()}
    found = set()
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a and len(v) == len(vector))
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            hard = [(i, -t) for t, i, other in scores if other != label and -50 * s <= -100 * t <= -95 * s][:per_positive]
            found |= {(a, p, rank, i, -s, score) for rank, (i, score) in enumerate(hard, 1)}
    return found


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CELL_ROWS", 64)
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=6) + [2, 0, 0, 0, 0, 0]).tolist(), str(i % 3)) for i in range(300)]
    rows += [(1000 + i, rows[10][1], "1") for i in range(40)]  # copies of one vector
    rows += [(10, rows[10][1], "1"), (20, [9.0] * 6, "0"), (None, [1.0] * 6, "1"), (500, None, "1"), (550, [1.0] * 6, None), (600, [], "1")]
    rows += [(650, [1.0, None] * 3, "1"), (700, [math.nan] * 6, "1"), (750, [math.inf] * 6, "1"), (800, [1.0, 2.0], "1"), (801, [2.0, 2.0], "1"), (802, [1.0, 1.0], "2")]
    frame = spark.createDataFrame([(*row, 0) for row in rows], VECTORS)
    got = negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0, Workspace(spark, "test"))
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, lambda i: i % 10 == 0)
    assert got.where("anchor_id = 800").count() > 0
    assert negatives.mine_negatives(frame.limit(0), F.lit(True), Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("size", [1, 300, 10**6, 10**8])
def test_packed_products_are_exact(size):
    draw = np.random.default_rng(size)
    left, right = (draw.integers(-size, size + 1, (n, 33)) for n in (5, 41))
    assert (negatives.packed_products(left, right) == np.array([[sum(int(x) * int(y) for x, y in zip(a, b)) for b in right] for a in left])).all()


DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string"


def made_up_docs(n):
    """Short documents of four sources, one of them nameless, one much larger than the others."""
    sources = ["big", "big", "big", "äther", None, "tiny"]
    return [(i, None if i % 11 == 5 else f"word {i}\n" * (i % 7 + (i % 6 == 0)), "en" if i % 3 else None, sources[i % 6] if i % 60 != 59 else "rare", i, "x") for i in range(n)]


def test_mix_meets_its_targets(spark):
    rows = made_up_docs(900) + [(3, "one two three", "en", "big", 1, "x")] * 3
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), ("äther", 2.0), (None, 3.0), ("tiny", 1.0), ("rare", 40.0), ("absent", 5.0)], "source string, weight double")
    got = mixing.mix_sources(docs, weights, Workspace(spark, "test")).collect()
    sizes = {}
    for _, text, _, source, _, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    given = {r.source: r.weight for r in weights.collect() if r.source in sizes}
    # Water rises evenly by weight until it holds all words; a source is full at three times its size.
    low, high = 0.0, float(sum(sizes.values()))
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(3 * sizes[s], w * middle) for s, w in given.items()) < sum(sizes.values()) else (low, middle)
    assert len(got) == len(rows)
    for source, weight in given.items():
        mine = [r for r in got if r.source == source]
        target = min(3 * sizes[source], weight * high)
        assert all(r.source_size == sizes[source] and r.target == pytest.approx(target) for r in mine)
        assert sum(r.taken for r in mine) == round(mine[0].target)
        assert len([r for r in mine if r.size and r.taken % r.size]) <= 1
        assert max(r.taken - 3 * r.size for r in mine) <= 0
    again = mixing.mix_sources(docs.repartition(5), weights, Workspace(spark, "test"))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert mixing.mix_sources(docs.limit(0), weights, Workspace(spark, "test")).count() == 0


def test_mix_without_weights_or_words(spark):
    docs = spark.createDataFrame([(1, None, None, "a", 1, ""), (2, "", None, "a", 1, ""), (3, "some words", None, "b", 1, "")], DOCS)
    weights = spark.createDataFrame([("a", 1.0), ("b", None)], "source string, weight double")
    assert {(r.doc_id, r.taken) for r in mixing.mix_sources(docs, weights, Workspace(spark, "test")).collect()} == {(1, 0), (2, 0), (3, 0)}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    i, text, lang, source, n_chars, _ = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)))


def plain_tree(leaves):
    """Root and, per leaf, the sibling digests up to it."""
    proofs, groups, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for i in range(len(run)):
                for leaf in groups[at + i]:
                    proofs[leaf] += "".join(run[:i] + run[i + 1 :])
            parents.append(digest("".join(run)))
            merged.append([leaf for group in groups[at : at + 3] for leaf in group])
        nodes, groups = parents, merged
    return nodes[0], proofs


def plain_manifest(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))) for s in sources}
    trees = {s: plain_tree([plain_leaf(r) for r in members[s]]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    return sorted((r[0] is not None, r[0] or 0, plain_leaf(r), trees[s][0], root, proof + above[k]) for k, s in enumerate(sources) for r, proof in zip(members[s], trees[s][1]))


def as_rows(whole):
    found = whole.select("id", *[manifest.hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], manifest.sibling_text(F.col("witness")).alias("proof"))
    return sorted((r.id is not None, r.id or 0, *r[1:]) for r in found.collect())


@pytest.mark.parametrize("n", [1, 10, 400])
def test_manifest_equals_a_plain_tree(spark, n):
    rows = made_up_docs(n) + [(None, "no id", None, "big", None, "x")] * 2
    space = Workspace(spark, "test")
    assert as_rows(manifest.complete_manifest(manifest.append_documents(spark.createDataFrame(rows, DOCS), space), space)) == plain_manifest(rows)


def test_tall_tree_and_later_batches(spark):
    rows = [(i, f"text {i}", None, "big" if i % 4 else "small", i, "x") for i in range(9000)]
    space = Workspace(spark, "test")
    first = manifest.append_documents(spark.createDataFrame(rows[:3100], DOCS), space)
    both = manifest.append_documents(spark.createDataFrame(rows[3100:], DOCS), Workspace(spark, "test"), first)
    assert as_rows(manifest.complete_manifest(both, space)) == plain_manifest(rows)


def test_verification_finds_changes(spark):
    rows = made_up_docs(200)
    docs, space = spark.createDataFrame(rows, DOCS), Workspace(spark, "test")
    whole = manifest.complete_manifest(manifest.append_documents(docs, space), space)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    got = {r.id: r.verified for r in manifest.verify_documents(whole, changed).collect()}
    assert got == {r[0]: r[0] % 2 == 1 or not r[1] for r in rows}
    empty = manifest.complete_manifest(manifest.append_documents(docs.limit(0), Workspace(spark, "test")), Workspace(spark, "test"))
    assert empty.count() == 0
