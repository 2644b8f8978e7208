"""Token ids of whole texts, with repeated words encoded once.

Word tokenizers never join characters across white space, so a text's ids are those of
its white-space chunks one after the other. Each Python worker remembers the ids of the
chunks it has met, up to a limit, and encodes only new ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

REMEMBERED_CHUNKS = 500_000
SLICE_BYTES = 4_000_000
WORD_END = b" "
# does nothing to ASCII without white space but lower its letters
LOWERING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


class WordTokenizer:
    """The parts of a ``tokenizers`` definition of byte-level BPE with marked word ends.

    ``ids`` maps the bytes of each token to its id, with a blank for the end of a word.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        mark = model["end_of_word_suffix"]
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.ids: dict[bytes, int] = {}
        for token, i in model["vocab"].items():
            # the mark alone is ordinary text
            end = token.endswith(mark) and token != mark
            text = token.removesuffix(mark) if end else token
            self.ids[bytes(map(letters.__getitem__, text)) + WORD_END * end] = i
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._find_words = regex.compile(pattern).findall
        self._find_words_and_lines = regex.compile(f"{pattern}|\n").findall
        self._lowers = content["normalizer"].get("normalizers") == LOWERING
        ascii_pattern = pattern.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
        self._find_ascii_words_and_lines = re.compile(f"{ascii_pattern}|\n", re.ASCII).findall

    def _normal(self, chunks: list[str]) -> list[str]:
        normal = self._normalize("\x01".join(chunks)).split("\x01")
        # else some chunk holds the separator itself
        return normal if len(normal) == len(chunks) else list(map(self._normalize, chunks))

    def words_by_line(self, chunks: list[str]) -> list[str]:
        """The words of all chunks in one list, with a line end after those of each chunk."""
        text = "\n".join(chunks) + "\n"
        if self.special and self._special_pattern.search(text):
            return [word for words in self.words(chunks) for word in (*words, "\n")]
        if self._lowers and text.isascii():
            return self._find_ascii_words_and_lines(text.lower())
        return self._find_words_and_lines("\n".join(self._normal(chunks)) + "\n")

    def words(self, chunks: list[str]) -> list[list[str]]:
        """The words of each chunk; special tokens are words of their own."""
        normal = self._normal(chunks)
        words = list(map(self._find_words, normal))
        for i, chunk in enumerate(chunks):
            if "<" in chunk and self.special and self._special_pattern.search(chunk):
                pieces = self._special_pattern.split(chunk)
                words[i] = list(chain.from_iterable(
                    [p] if p in self.special else self._find_words(self._normalize(p)) for p in pieces
                ))
        return words


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for letters from 256 on.
    """
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    rest = iter(sorted(letter for letter in alphabet if ord(letter) >= 256))
    return [chr(b) if chr(b) in alphabet else next(rest) for b in range(256)]


class ChunkEncoder:
    """Texts to little-endian unsigned 32-bit ids; subclasses encode the chunks not met before."""

    def __init__(self) -> None:
        self.known: dict[bytes, bytes] = {}

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # a view, since texts may hold bytes that are no UTF-8
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        places = split.values.dictionary_encode()
        chunks = places.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self.known.get, chunks))
        missing = [at for at, ids in enumerate(encoded) if ids is None]
        if len(self.known) + len(missing) > REMEMBERED_CHUNKS:
            # what occurs here again is what occurs often
            self.known = {c: ids for c, ids in zip(chunks, encoded) if ids is not None}
        # chunks of ASCII alone are split into words faster
        for plain in (True, False):
            group = [at for at in missing if chunks[at].isascii() == plain]
            for at, ids in zip(group, self.encode_chunks([chunks[at].decode("utf-8", "replace") for at in group])):
                encoded[at] = self.known[chunks[at]] = ids
        joined = pa.array(encoded, pa.large_binary()).take(places.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        ids = joined.buffers()[2].to_pybytes()
        return [ids[a:b] for a, b in pairwise(ends)]


class FastEncoder(ChunkEncoder):
    """Merges all new words in one call of ``tiktoken``, ranked by their ids as the definition ranks them.

    Chunks stand on lines of their own there. No chunk holds a line end, so its id marks
    where the ids of each chunk stop.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = WordTokenizer(definition)
        self.merger = tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=self.tokenizer.ids, special_tokens=self.tokenizer.special
        )
        self.line_end = self.tokenizer.ids[b"\n" + WORD_END]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if not chunks:
            return []
        text = " ".join(self.tokenizer.words_by_line(chunks)) + " "
        ids = self.merger.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        ends = (4 * np.flatnonzero(ids == self.line_end)).tolist()
        packed = ids.tobytes()
        return [packed[a + 4 : b] for a, b in pairwise([-4, *ends])]


@lru_cache(maxsize=1)
def fast_encoder(definition: str) -> FastEncoder:
    """One encoder per Python worker, so that later tasks find the chunks of earlier ones."""
    return FastEncoder(definition)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file (a few MB) for every executor; only the driver reads the path."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def slices(texts: list[bytes], least: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of ``texts`` of about ``least`` bytes each, with the position of their first text."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= least or end == len(texts):
            yield start, texts[start:end]
            start, size = end, 0
