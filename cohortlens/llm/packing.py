"""Packing documents into training sequences of a fixed number of tokens.

How documents fit together depends on their lengths alone, and there are no more lengths
than a sequence has tokens. The number of pieces per length, a table of that bounded size,
is therefore all that planning needs, whatever the size of the corpus. The plan says which
lengths share a sequence and how often; every piece then finds its place by its number
among the pieces of its length.

Best two fit: a sequence is filled greedily, the longest piece that fits first. Then its
shortest piece gives way to the two unpacked pieces that fill the gap best, if they leave
less of it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import texts_of
from cohortlens.llm.token_ids import broadcast_definition, fast_encoder, slices

ID_BYTES = 4


# ------------------------------------------------------------------ pieces


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds task and place: which task makes a piece, and how many of its length that task made before."""
    task, met = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        places = []
        for length in batch.column("length").to_pylist():
            places.append(met[length])
            met[length] += 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([task] * batch.num_rows, pa.int32()), pa.array(places, pa.int64())],
            [*batch.schema.names, "task", "place"],
        )


def number_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` of any kind, which need a length, as ``pack_pieces`` takes them once they are stored."""
    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(numbered, f"{columns}, task int, place bigint")


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity`` ids.

    ``docs`` needs doc_id and text; other columns are ignored. ``end_id`` closes each document,
    so missing and empty texts are one piece of one id. Only documents longer than ``capacity``
    are cut. Repeated rows give repeated pieces.

    Returns doc_id, piece (from 0), start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit integers) and the columns of ``numbered``.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)
    end, step = np.uint32(end_id).astype("<u4").tobytes(), capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(texts_of(batch)):
                encoded = [ids + end for ids in fast_encoder(definition.value).encode(texts)]
                places = [(row, at) for row, ids in enumerate(encoded) for at in range(0, len(ids), step)]
                rows, starts = (np.array(column, dtype=np.int64) for column in zip(*places))
                pieces = [encoded[row][at : at + step] for row, at in places]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(first + rows)),
                        pa.array((starts // step).astype(np.int32)),
                        pa.array(starts // ID_BYTES),
                        pa.array([len(p) // ID_BYTES for p in pieces], pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: numbered(cut(batches)),
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary, task int, place bigint",
    )


# ------------------------------------------------------------------ plan


@dataclass(frozen=True)
class Plan:
    """Where the pieces of each length go.

    Pieces are numbered from 0, shorter lengths first. Those from ``first_number[i]`` on, up to
    the next run, have length ``length[i]``: ``per_sequence[i]`` of them lie side by side from
    ``offset[i]`` on in sequence ``first_sequence[i]``, as many in the next one, and so on.
    """

    first_of_length: np.ndarray
    first_number: np.ndarray
    length: np.ndarray
    per_sequence: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def fullest_pair(left: np.ndarray, gap: int) -> tuple[int, int]:
    """Lengths of the two available pieces that fill most of ``gap``; (0, 0) if no two fit."""
    available = np.flatnonzero(left[: gap + 1])
    if not len(available):
        return 0, 0
    # the longest available length up to each length
    longest = np.maximum.accumulate(np.where(left[: gap + 1] > 0, np.arange(gap + 1), 0))
    partner = longest[np.minimum(gap - available, available)]
    # a piece pairs with one of its own length only where there are two
    alone = (partner == available) & (left[available] < 2)
    partner = np.where(alone, longest[available - 1], partner)
    total = np.where(partner > 0, available + partner, 0)
    best = int(np.argmax(total))
    return (int(available[best]), int(partner[best])) if total[best] else (0, 0)


def fill_sequence(left: np.ndarray, capacity: int) -> Counter[int]:
    """The lengths of the pieces that fill the next sequence, from the numbers ``left`` per length."""
    left, content, gap = left.copy(), Counter(), capacity
    while gap:
        available = np.flatnonzero(left[: gap + 1])
        if not len(available):
            break
        length = int(available[-1])
        count = min(int(left[length]), gap // length)
        content[length] += count
        left[length] -= count
        gap -= count * length
    shortest = min(content)
    pair = fullest_pair(left, gap + shortest) if gap else (0, 0)
    if sum(pair) > shortest:
        content[shortest] -= 1
        content.update(pair)
    return +content


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Pack ``counts`` pieces per length, none longer than ``capacity``.

    The same lengths come together again until one of them runs short, so the work depends
    on the number of different lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    left[list(counts)] = list(counts.values())
    first_of_length = np.cumsum(left) - left
    number, sequence, runs = first_of_length.copy(), 0, []
    while left.any():
        content = fill_sequence(left, capacity)
        times = min(int(left[length]) // n for length, n in content.items())
        offset = 0
        for length, n in sorted(content.items(), reverse=True):
            runs.append((int(number[length]), length, n, sequence, offset))
            number[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return Plan(first_of_length, *columns, sequences=sequence)


# ------------------------------------------------------------------ placing


def pack_pieces(pieces: DataFrame, capacity: int, stored) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, which have a length of 1 to ``capacity`` each.

    ``pieces`` come from ``cut_documents`` or ``number_pieces`` and must be stored, as another
    run of these might deal them to other tasks. Sequences hold at most ``capacity`` tokens, and
    their pieces follow each other from 0 without gaps. Other columns are kept, and repeated
    pieces are packed like any others. ``stored(df, name)`` writes a table to the shared folder
    and reads it back.
    """
    per_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    # at most ``capacity`` rows
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = plan.value
        for batch in batches:
            length, at, earlier_tasks = (batch.column(c).to_numpy() for c in ("length", "place", "before"))
            number = p.first_of_length[length] + earlier_tasks + at
            run = np.searchsorted(p.first_number, number, side="right") - 1
            sequences, beside = np.divmod(number - p.first_number[run], p.per_sequence[run])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(p.first_sequence[run] + sequences),
                 pa.array(p.offset[run] + beside * length)],
                [*kept, "sequence_id", "offset"],
            )

    kept = [name for name in pieces.columns if name not in ("task", "place")]
    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.select(*kept).dtypes)
    return pieces.join(before, ["task", "length"]).mapInArrow(place, f"{columns}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, ids and doc_ids of each packed sequence, its pieces joined in their order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
