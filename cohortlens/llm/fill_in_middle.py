"""Fill-in-the-middle training texts, cut from seekable compressed documents.

A text is stored as independent zstandard frames that end with a line, each with the
number of lines and characters before it. A cut between two lines is then found by the
running counts and by opening the one frame that holds it. The rearranged text is written
by streaming the frames in their new order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.corpus import texts_of, whole_text
from cohortlens.llm.token_ids import SLICE_BYTES, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_BYTES = 64 << 10
FRAMES = "array<struct<lines_before:bigint,chars_before:bigint,frame:binary>>"


@dataclass(frozen=True)
class Shares:
    """Percentages of documents: how many are rearranged, and how many of those suffix first."""

    rearranged: int = 100
    suffix_first: int = 50


def count_lines(text: bytes) -> int:
    """Lines of a text, each with its line feed; the last one may lack it."""
    return text.count(b"\n") + (not text.endswith(b"\n") and text != b"")


def count_chars(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def compress_text(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[tuple[int, int, bytes]]:
    """Lines before, characters before and content of each frame of whole lines."""
    compressor = zstandard.ZstdCompressor(level=1)
    frames, start, lines, chars = [], 0, 0, 0
    while start < len(text):
        # the line that crosses the limit still belongs to the frame
        end = text.find(b"\n", start + frame_bytes - 1) + 1 or len(text)
        content = text[start:end]
        frames.append((lines, chars, compressor.compress(content)))
        lines, chars, start = lines + count_lines(content), chars + count_chars(content), end
    return frames


def compress_documents(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """doc_id, n_lines, marked and frames of each whole text; a missing text counts as empty.

    ``marked`` tells that the text itself holds a marker. Columns other than doc_id and text
    are ignored. Repeated rows give repeated results; an empty text has no frames.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(texts_of(batch)):
                frames = [
                    [{"lines_before": n, "chars_before": c, "frame": f} for n, c, f in compress_text(t, frame_bytes)]
                    for t in texts
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array(map(count_lines, texts), pa.int64()),
                        batch.column("marked").slice(first, len(texts)),
                        pa.array(frames, frame_type),
                    ],
                    ["doc_id", "n_lines", "marked", "frames"],
                )

    frame_type = pa.list_(pa.struct({"lines_before": pa.int64(), "chars_before": pa.int64(), "frame": pa.binary()}))
    text, id_type = whole_text(), docs.schema["doc_id"].dataType.simpleString()
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    return docs.select("doc_id", text.alias("text"), marked.alias("marked")).mapInArrow(
        compress, f"doc_id {id_type}, n_lines bigint, marked boolean, frames {FRAMES}"
    )


def draw(seed: int, number: int) -> Column:
    """One of the independent random numbers of a document, from the hash of seed and doc_id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key, 256), 8 * number + 1, 8), 16, 10).cast("bigint")


def plan_cuts(compressed: DataFrame, seed: int, shares: Shares = Shares()) -> DataFrame:
    """Adds first_cut and second_cut (lines before them) and form to each compressed document.

    Both depend on the seed and the doc_id alone, so a document is cut alike in every run.
    Empty texts and those that hold a marker stay plain. Documents without an id share
    their random numbers.
    """
    cuts = [draw(seed, number) % (F.col("n_lines") + 1) for number in (0, 1)]
    plain = F.col("marked") | (F.col("n_lines") == 0) | (draw(seed, 2) % 100 >= shares.rearranged)
    return compressed.select(
        "*",
        F.least(*cuts).alias("first_cut"),
        F.greatest(*cuts).alias("second_cut"),
        F.when(plain, "plain").when(draw(seed, 3) % 100 < shares.suffix_first, "spm").otherwise("psm").alias("form"),
    )


class SeekableText:
    """A text in compressed frames that is read from any line to any other."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.starts = [f["lines_before"] for f in frames]
        self.opened: dict[int, bytes] = {}

    def open(self, at: int) -> bytes:
        return self.opened.get(at) or zstandard.decompress(self.frames[at]["frame"])

    def seek(self, line: int) -> tuple[int, int, int]:
        """Frame, byte in it and characters before the start of a line; opens that frame only."""
        if not self.frames:
            return 0, 0, 0
        at = bisect_right(self.starts, line) - 1
        content = self.opened[at] = self.open(at)
        place = 0
        for _ in range(line - self.starts[at]):
            place = content.find(b"\n", place) + 1 or len(content)
        return at, place, self.frames[at]["chars_before"] + count_chars(content[:place])

    def stream(self, start: tuple[int, int], end: tuple[int, int] | None = None) -> Iterator[bytes]:
        """The bytes between two places, frame by frame; up to the last one without ``end``."""
        last, stop = end or (len(self.frames) - 1, None)
        for at in range(start[0], last + 1):
            yield self.open(at)[start[1] if at == start[0] else 0 : stop if at == last else None]


def rearranged(text: SeekableText, first: tuple[int, int], second: tuple[int, int], form: str) -> Iterator[bytes]:
    """The output text in pieces: its parts behind their markers, in the order of the form."""
    if form == "plain":
        yield from text.stream((0, 0))
        return
    parts = {
        PREFIX: lambda: text.stream((0, 0), first),
        SUFFIX: lambda: text.stream(second),
        MIDDLE: lambda: text.stream(first, second),
    }
    for marker in (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE):
        yield marker.encode()
        yield from parts[marker]()


def restore_text(output: bytes, form: str) -> bytes:
    """The original text, from the output and its form alone."""
    if form == "plain":
        return output
    names = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
    starts = [output.index(name.encode()) for name in names]
    ends = [*starts[1:], len(output)]
    part = {name: output[a + len(name) : b] for name, a, b in zip(names, starts, ends)}
    return part[PREFIX] + part[MIDDLE] + part[SUFFIX]


def fill_in_middle(planned: DataFrame, with_output: bool = True) -> DataFrame:
    """Rearranges the documents of ``plan_cuts`` into training texts.

    Returns doc_id, n_lines, form, prefix_chars and middle_chars (none for plain texts), the
    SHA-256 digests output_sha256 and restored_sha256, the latter of the text that
    ``restore_text`` rebuilds from the output, and the output itself. ``with_output=False``
    leaves the texts in the tasks and returns the rest.
    """
    id_type = planned.schema["doc_id"].dataType.simpleString()
    columns = (
        f"doc_id {id_type}, n_lines bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output_sha256 string, restored_sha256 string" + ", output string" * with_output
    )
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def transform(doc: dict) -> tuple[dict, bytes]:
        text, plain = SeekableText(doc["frames"]), doc["form"] == "plain"
        (*first, before_first), (*second, before_second) = map(text.seek, (doc["first_cut"], doc["second_cut"]))
        digest, pieces = hashlib.sha256(), []
        for piece in rearranged(text, tuple(first), tuple(second), doc["form"]):
            digest.update(piece)
            pieces.append(piece)
        output = b"".join(pieces)
        return {
            "doc_id": doc["doc_id"],
            "n_lines": doc["n_lines"],
            "form": doc["form"],
            "prefix_chars": None if plain else before_first,
            "middle_chars": None if plain else before_second - before_first,
            "output_sha256": digest.hexdigest(),
            "restored_sha256": hashlib.sha256(restore_text(output, doc["form"])).hexdigest(),
        }, output

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for at in range(batch.num_rows):
                row, output = transform({name: batch.column(name)[at].as_py() for name in batch.schema.names})
                if with_output:
                    row["output"], size = output.decode("utf-8", "replace"), size + len(output)
                rows.append(row)
                if size >= SLICE_BYTES:  # hand long outputs on before more of them pile up
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return planned.select("doc_id", "n_lines", "first_cut", "second_cut", "form", "frames").mapInArrow(rearrange, columns)
