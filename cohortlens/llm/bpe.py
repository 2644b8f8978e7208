"""Byte-pair encoding by forced boundaries, and its decoding.

A merge can only join two neighbouring bytes if some vocabulary token holds them side
by side. Where no token does, a cut is certain: a word is split there, the fragments
are merged on their own, and their tokens follow each other. Fragments recur far more
often than texts, so each Python worker merges a new fragment once.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.corpus import texts_of
from cohortlens.llm.token_ids import WORD_END, ChunkEncoder, WordTokenizer, broadcast_definition, slices

REMEMBERED_FRAGMENTS = 200_000


class ForcedBoundaryEncoder(ChunkEncoder):
    """Encodes words by the vocabulary and merge ranks of a tokenizer definition."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = WordTokenizer(definition)
        self.ids = self.tokenizer.ids
        self.joined = {pair for token in self.ids for pair in pairwise(token.removesuffix(WORD_END))}
        self.fragments: dict[bytes, list[int]] = {}

    def merge(self, fragment: bytes) -> list[int]:
        """Join the neighbours of lowest rank, everywhere at once, until none can be joined.

        Ids rank the merges. A blank at the end belongs to the last byte from the start.
        """
        size = len(fragment) - fragment.endswith(WORD_END)
        parts = [fragment[i : i + 1] for i in range(size - 1)] + [fragment[size - 1 :]]
        rank, never = self.ids.get, len(self.ids)
        while len(parts) > 1:
            ranks = [rank(a + b, never) for a, b in pairwise(parts)]
            best = min(ranks)
            if best == never:
                break
            merged, done = [], 0
            for i in [ranks.index(best)] if ranks.count(best) == 1 else range(len(ranks)):
                if ranks[i] == best and i >= done:
                    merged += [*parts[done:i], parts[i] + parts[i + 1]]
                    done = i + 2
            parts = merged + parts[done:]
        return [self.ids[p] for p in parts]

    def word(self, word: str) -> list[int]:
        """Ids of one word: cut where no token can reach across, merge, concatenate."""
        if word in self.tokenizer.special:
            return [self.tokenizer.special[word]]
        letters = word.encode()
        cuts = [i for i, pair in enumerate(pairwise(letters), 1) if pair not in self.joined]
        ids: list[int] = []
        for start, end in pairwise([0, *cuts, len(letters)]):
            fragment = letters[start:end] + WORD_END * (end == len(letters))
            if fragment not in self.fragments:
                self.fragments[fragment] = self.merge(fragment)
            ids += self.fragments[fragment]
        return ids

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if len(self.fragments) > REMEMBERED_FRAGMENTS:
            self.fragments.clear()
        encoded = []
        for words in self.tokenizer.words(chunks) if chunks else []:
            ids = [i for word in words for i in self.word(word)]
            encoded.append(struct.pack(f"<{len(ids)}I", *ids))
        return encoded


@lru_cache(maxsize=1)
def encoder(definition: str) -> ForcedBoundaryEncoder:
    return ForcedBoundaryEncoder(definition)


@lru_cache(maxsize=1)
def token_texts(definition: str) -> np.ndarray:
    """The text of each id, at its position."""
    content = json.loads(definition)
    texts = {i: token for token, i in content["model"]["vocab"].items()}
    texts |= {t["id"]: t["content"] for t in content["added_tokens"]}
    return np.array([texts.get(i, "") for i in range(max(texts) + 1)], dtype=object)


def text_of_ids(ids: bytes, tokens: np.ndarray) -> str:
    """The text that little-endian unsigned 32-bit ids stand for: their tokens with blanks between them."""
    return " ".join(tokens[np.frombuffer(ids, dtype="<u4")])


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids of each whole text; ids are little-endian unsigned 32-bit integers.

    ``docs`` needs doc_id and text; other columns are ignored. Missing and empty texts,
    and those of white space alone, have no ids. Repeated rows give repeated results.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(definition.value).encode
        for batch in batches:
            for first, texts in slices(texts_of(batch)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array(encode_texts(texts), type=pa.binary())],
                    ["doc_id", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and the decoded text of each row of ``encode_documents``."""
    definition = broadcast_definition(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(definition.value)
        for batch in batches:
            for first, ids in slices([i or b"" for i in batch.column("ids").to_pylist()]):
                texts = [text_of_ids(i, tokens) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(ids)) for c in batch.columns), pa.array(texts, type=pa.string())],
                    ["doc_id", "ids", "text"],
                )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: encode each whole text, decode its ids, digest both.

    Texts and ids stay in the task that reads them. Rows are treated as by ``encode_documents``.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, tokens = encoder(definition.value).encode, token_texts(definition.value)
        for batch in batches:
            for first, texts in slices(texts_of(batch)):
                ids = encode_texts(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                        pa.array([hashlib.sha256(text_of_ids(i, tokens).encode()).hexdigest() for i in ids], pa.string()),
                    ],
                    names,
                )

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
