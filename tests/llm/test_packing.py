"""Packed sequences: plans against packing one piece at a time, places and ids against the tokenizers library."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import packing
from cohortlens.llm.corpus import stored, tokenizer_file


def pack_one_by_one(lengths, capacity):
    """The contents of each sequence, packed from a list of single pieces."""
    left, packed = sorted(lengths), []
    while left:
        content, gap = [], capacity
        for length in reversed(left):
            if length <= gap:
                content.append(length)
                gap -= length
        for length in content:
            left.remove(length)
        if gap:
            shortest = min(content)
            pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1 :] if a + b <= gap + shortest]
            if pairs and max(pairs)[0] > shortest:
                _, a, b = max(pairs)
                content.remove(shortest)
                content += [a, b]
                left.remove(a)
                left.remove(b)
                left.append(shortest)
                left.sort()
        packed.append(sum(content))
    return packed


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_a_plan_packs_as_well_as_piece_by_piece(lengths):
    plan = packing.plan_sequences(Counter(lengths), 20)
    assert plan.sequences == len(pack_one_by_one(lengths, 20))


def check_places(rows, capacity):
    """Pieces follow each other in each sequence from 0 without gaps."""
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pieces_of_many_tasks_share_sequences(spark):
    lengths = np.random.default_rng(5).integers(1, 65, 4000).tolist() + [7] * 3000
    pieces = spark.createDataFrame([(n, i % 10) for i, n in enumerate(lengths)], "length bigint, offset_before int")
    rows = packing.pack_pieces(stored(packing.number_pieces(pieces.repartition(7)), "pieces"), 64, stored).collect()
    assert Counter(r.length for r in rows) == Counter(lengths)
    assert check_places(rows, 64) <= -(-sum(lengths) // 64) * 1.01


# made up for the test: missing, empty, cut, repeated and special texts
TEXTS = [None, "", "short", "short", "word " * 50, "a b c d e f g", "<|endoftext|> x", "z" * 300, *["two words"] * 9]


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_sequences_hold_the_ids_of_all_documents(documents, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = documents(list(enumerate(texts))).withColumn("length", F.lit("clash"))
    pieces = stored(packing.cut_documents(docs, path, end_id=0, capacity=16), "pieces")
    packed = packing.pack_pieces(pieces, 16, stored)
    rows = packed.collect()
    check_places(rows, 16)
    sequence = {r.sequence_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in packing.sequences(packed).collect()}
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id]) == r.piece * 16
        found[r.doc_id] += sequence[r.sequence_id][r.offset : r.offset + r.length]
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
