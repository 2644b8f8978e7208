"""Merkle manifests against a plain recursive construction."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import manifest
from cohortlens.llm.corpus import stored

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, position string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of digests, and per node the siblings on its way up as (before, after)."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for n in run:
                for i in members[n]:
                    paths[i].append(("".join(nodes[run.start : n]), "".join(nodes[n + 1 : run.stop])))
        members = [[i for n in run for i in members[n]] for run in runs]
        nodes = [digest(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], paths


def expected(rows):
    """doc_id -> leaf, subroot, root and digest of the proof."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(r) for r in sorted(groups[g], key=lambda r: r[0])]) for g in ordered}
    root, above = climb([trees[g][0] for g in ordered])
    found = {}
    for g, upper in zip(ordered, above):
        for row, path in zip(sorted(groups[g], key=lambda r: r[0]), trees[g][1]):
            found[row[0]] = (leaf(row), trees[g][0], root, digest(*(a + b for a, b in path + upper)))
    return found


def make_rows(sizes, ids):
    """Rows of groups of the given sizes, with made-up texts, some missing."""
    pick = random.Random(3)
    return [
        (next(ids), pick.choice([None, "", "Text", "Grüße 漢字"]) if i % 3 else f"Text {i}", lang, pick.choice([None, "web"]), i, "x", "y")
        for lang, size in sizes.items() for i in range(size)
    ]


def spread_ids():
    """Unordered ids: close together, far apart, negative and very large."""
    pick, seen = random.Random(4), set()
    while True:
        i = pick.choice([pick.randrange(500), pick.randrange(-(2**40), 2**40), pick.randrange(2**62, 2**63 - 1)])
        if i not in seen:
            seen.add(i)
            yield i


@pytest.mark.parametrize("sizes", [
    {"en": 200, None: 9, "": 1, "de": 8, "fr": 65, "é": 2, "zh": 1, "a": 1, "b": 1, "c": 3},
    {"en": 1},
    {"en": 5, "de": 64},
])
def test_manifest_equals_the_recursive_construction(spark, sizes):
    rows = make_rows(sizes, spread_ids())
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = manifest.build_manifest(manifest.leaves(docs, "doc_id", "lang", COLUMNS), stored)
    changed = docs.withColumn("text", F.when(F.col("n_chars") == 0, "tampered").otherwise(F.col("text")))
    got = manifest.verify(manifest.leaves(changed, "doc_id", "lang", COLUMNS), made).collect()
    want, tampered = expected(rows), {r[0] for r in rows if r[4] == 0}
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want
    for r in got:
        assert r.verified == (r.id not in tampered) == (r.folded_root == r.root)


def test_repeated_missing_and_unknown_ids(spark):
    def row(i, text, lang="en"):
        return (i, text, lang, "web", 1, "x", "y")

    rows = [row(1, "a"), row(1, "a"), row(2, "b"), row(2, "other"), row(None, "c"), row(9, "alone", "de"), row(9, "alone", "de")]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = manifest.build_manifest(manifest.leaves(docs, "doc_id", "lang", COLUMNS), stored)
    presented = docs.unionByName(spark.createDataFrame([row(3, "new"), row(1, "a", "fr")], SCHEMA))
    got = manifest.verify(manifest.leaves(presented, "doc_id", "lang", COLUMNS), made).collect()
    assert len(got) == 9
    by_id = defaultdict(list)
    for r in got:
        by_id[r.id].append(r.verified)
    # of two different rows with one id, one is in the manifest
    assert {i: sorted(v) for i, v in by_id.items()} == {
        1: [False, True, True], 2: [False, True], 3: [False], None: [False], 9: [True, True]
    }


def test_manifest_of_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    made = manifest.build_manifest(manifest.leaves(docs, "doc_id", "lang", COLUMNS), stored)
    assert manifest.verify(manifest.leaves(docs, "doc_id", "lang", COLUMNS), made).count() == 0
