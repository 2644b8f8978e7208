"""Groups of documents whose five-word shingles overlap by a Jaccard share of 0.75 or more.

Two sets that similar share a shingle among the first quarter of either, whatever common
order the shingles have. The order here puts rare shingles first, so that a document's
prefix seldom holds what many documents share, and most index entries meet nothing.

* Equal sets become one entry, named by a digest, before anything is compared.
* Entries of a rare shingle are compared in all pairs. How many prefix shingles a pair
  shares bounds its overlap, and only pairs that can still reach the threshold are
  checked on their texts.
* Entries of a frequent shingle come from large groups of near copies or from passages
  that many documents share. They are compared with the first entries of their list,
  which starts with the sets that have the fewest rare shingles. Where documents differ
  in what they add to a common part, nothing is closer to a set than these.

The checked pairs are links; documents that links connect form a group. Links between
frequent shingles alone may be missing then, but only inside a group. So wherever not all
sets of a group are linked yet, all its pairs are counted, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.corpus import most_frequent, texts_of
from cohortlens.llm.token_ids import slices

SHINGLE_WORDS = 5
# a share of 3/4 in exact integers
SHARE, OF = 3, 4
FREQUENT = 50
FREQUENT_LISTED = 1_000_000
COMPARED = 32
HELD_SHINGLES = 2_000_000
BLOCK_SETS = 2_000
BLOCK_SHINGLES = 1_000_000

HASHED_BYTES = 500_000
LONG_WORD = 64

MIX = np.uint64(0x9E3779B97F4A7C15)
# 1 for all bytes but ASCII white space
IN_WORD = np.ones(256, dtype=np.int8)
IN_WORD[[9, 10, 11, 12, 13, 32]] = 0
# masks that keep the first bytes of a little-endian integer
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Different 64-bit integers for different ones, with every bit depending on all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts, and a 64-bit hash of it."""
    inside = IN_WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0), append=np.int8(0)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    # the eight bytes from each position on, as one integer
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    hashes = scrambled((eights[starts] & FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * MIX)
    left = np.flatnonzero(sizes > 8)
    for done in range(8, LONG_WORD, 8):
        rest = eights[starts[left] + done] & FIRST_BYTES[np.minimum(sizes[left] - done, 8)]
        hashes[left] = scrambled(hashes[left] * MIX + rest)
        left = left[sizes[left] > done + 8]
    for i in left.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : starts[i] + sizes[i]])
    return starts, hashes


def mixed_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words."""
    count = len(hashes) - size + 1
    mixed = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[i : i + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    return mixed ^ (mixed >> np.uint64(29))


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of all runs of five words of each text; fewer words form one run.

    Many texts are hashed at once. Runs that reach into the next text are left out.
    """
    for _, part in slices(texts, HASHED_BYTES):
        starts, hashes = word_hashes(b"\n".join(part).lower())
        runs = mixed_runs(hashes, SHINGLE_WORDS) if len(hashes) >= SHINGLE_WORDS else hashes[:0]
        ends = np.cumsum([len(t) + 1 for t in part])
        first = 0
        for end in np.searchsorted(starts, ends).tolist():
            if end - first >= SHINGLE_WORDS:
                shingles = np.sort(runs[first : end - SHINGLE_WORDS + 1])
                yield shingles[np.r_[True, shingles[1:] != shingles[:-1]]]
            else:
                yield mixed_runs(hashes[first:end], end - first) if end > first else hashes[:0]
            first = end


def set_name(shingles: np.ndarray) -> int:
    """A digest that names a set, as a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes(), seed=len(shingles)) - (1 << 63)


def prefix_length(size: int) -> int:
    """Shingles of a set of which a similar set has at least one among its own prefix."""
    return size + SHARE * size // -OF + 1


def linked(common: int, size_a: int, size_b: int) -> bool:
    return OF * common >= SHARE * (size_a + size_b - common)


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id of each document; set_id is null without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(texts_of(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_name(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"],
            )

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_id bigint")


def frequent_shingles(docs: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> np.ndarray:
    """Sorted hashes of the shingles that many documents share, FREQUENT_LISTED at most.

    Tasks report shingles that repeat among their own documents. The list only steers
    the order of shingles, so neither its bound nor what tasks overlook changes results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"]
            )

        held: list[np.ndarray] = []
        names: set[int] = set()
        size = 0
        for batch in batches:
            for shingles in shingle_sets(texts_of(batch)):
                name = set_name(shingles)
                if name in names:
                    continue
                names.add(name)
                held.append(shingles)
                size += len(shingles)
                if size > HELD_SHINGLES:
                    yield repeated()
                    held, names, size = [], set(), 0
        yield repeated()

    counts = store(
        docs.select("text")
        .mapInArrow(count, "shingle bigint, n bigint")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT),
        "frequent-shingles",
    )
    rows = most_frequent(counts, FREQUENT_LISTED).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def index_prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """shingle, frequent, n_rare, n_shingles, set_id: an entry for each prefix shingle of each set."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, names = shared.value, set()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for shingles in shingle_sets(texts_of(batch)):
                name = set_name(shingles)
                if not len(shingles) or name in names:
                    continue
                names.add(name)
                size = len(shingles)
                at = np.minimum(np.searchsorted(often, shingles), max(len(often) - 1, 0))
                common = often[at] == shingles if len(often) else np.zeros(size, dtype=bool)
                prefix = prefix_length(size)
                order = np.concatenate([np.flatnonzero(~common), np.flatnonzero(common)])[:prefix]
                n_rare = size - int(common.sum())
                for column, values in zip(columns, (
                    shingles[order].view(np.int64), common[order], np.full(prefix, n_rare),
                    np.full(prefix, size), np.full(prefix, name),
                )):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in columns],
                    ["shingle", "frequent", "n_rare", "n_shingles", "set_id"],
                )

    return docs.select("text").mapInArrow(
        index, "shingle bigint, frequent boolean, n_rare bigint, n_shingles bigint, set_id bigint"
    )


COMPARED_SCHEMA = "a bigint, b bigint, open boolean, sizes bigint, larger bigint, shingle bigint"


def compare_entries(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a prefix shingle, and the entries of frequent shingles.

    The entries of a shingle pass through one task in order and are compared as they
    come, so no list is ever held whole. Those of frequent shingles are passed on, with
    the set in a, no b, its size in sizes and its number of rare shingles in larger.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, earlier = None, []
        for batch in batches:
            shingles = batch.column("shingle").to_numpy()
            # entries that are alone in this batch matter only at its edges
            same = shingles[1:] == shingles[:-1]
            near = np.r_[True, same] | np.r_[same, True]
            rows = batch.filter(pa.array(near))
            pairs: list[tuple] = []
            for shingle, often, rare, size, name in zip(*(
                rows.column(c).to_pylist() for c in ("shingle", "frequent", "n_rare", "n_shingles", "set_id")
            )):
                mixed = rare < prefix_length(size)
                if shingle != current:
                    current, earlier = shingle, []
                elif earlier[-1][1] == name:
                    continue
                if often:
                    pairs.append((name, None, True, size, rare, shingle))
                pairs += [
                    (min(name, other), max(name, other), mixed and other_mixed, size + other_size, max(size, other_size), None)
                    for other_size, other, other_mixed in earlier
                    if other != name and OF * min(size, other_size) >= SHARE * max(size, other_size)
                ]
                if not often or len(earlier) < COMPARED:
                    earlier.append((size, name, mixed))
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.bool_() if i == 2 else pa.int64()) for i, c in enumerate(zip(*pairs))],
                    ["a", "b", "open", "sizes", "larger", "shingle"],
                )

    return (
        entries.repartition("shingle")
        .sortWithinPartitions("shingle", "n_rare", "n_shingles", "set_id")
        .mapInArrow(compare, COMPARED_SCHEMA)
    )


def candidate_pairs(compared: DataFrame) -> DataFrame:
    """a, b: the compared pairs that may be linked."""
    # No pair has more shingles in common than its prefixes share and one remainder holds.
    # Where both prefixes reach frequent shingles, not all that they share was counted.
    least = F.ceil(F.col("sizes") * SHARE / (SHARE + OF))
    most = F.col("shared") + F.ceil(F.col("larger") * SHARE / OF) - 1
    return (
        compared.where("b is not null")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.max("open").alias("open"),
             F.first("sizes").alias("sizes"), F.first("larger").alias("larger"))
        .where(F.col("open") | (most >= least))
        .select("a", "b")
    )


def separated_pairs(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """a, b: pairs of sets in different groups that may be linked through frequent shingles alone.

    ``groups`` has set_id and component; other sets are groups of their own. Sets that
    share a rare shingle were compared before. The others have at most their frequent
    shingles in common, which rules out most pairs by their sizes. One side of each pair
    is outside the group that leads its list, so large groups are not paired with themselves.
    """
    entries = compared.where("b is null").select(
        "shingle", F.col("a").alias("set_id"), F.col("sizes").alias("n_shingles"),
        (F.col("sizes") - F.col("larger")).alias("n_frequent"),
    )
    placed = entries.distinct().join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    lists = placed.groupBy("shingle").agg(
        F.max_by("component", F.struct("n_frequent", "set_id")).alias("leading"),
        F.min("component").alias("lowest"), F.max("component").alias("highest"),
    ).where("lowest != highest")
    split = placed.join(lists.select("shingle", "leading"), "shingle")
    one, other = split.where("component != leading").alias("one"), split.alias("other")
    sizes = F.col("one.n_shingles") + F.col("other.n_shingles")
    common = F.least("one.n_frequent", "other.n_frequent")
    possible = (
        (F.col("one.shingle") == F.col("other.shingle"))
        & (F.col("one.component") != F.col("other.component"))
        & (common * (SHARE + OF) >= sizes * SHARE)
    )
    return one.join(other, possible).select(
        F.least("one.set_id", "other.set_id").alias("a"), F.greatest("one.set_id", "other.set_id").alias("b")
    ).distinct()


def texts_of_sets(docs: DataFrame, pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """set_id and text of every set in ``pairs``, from the first document of its class."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes, "set_id")
    return docs.join(wanted, docs.doc_id == wanted.first_id).select("set_id", "text").dropDuplicates(["set_id"])


def checked_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ``texts`` (set_id, text) are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(shingle_sets(texts_of(batch, "text_a")), shingle_sets(texts_of(batch, "text_b")))
            keep = [linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)) for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(check, "a bigint, b bigint")
    )


def shared_counts(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` has in common with each set of ``other``."""
    sizes = [len(s) for s in (*one, *other)]
    shingles, column = np.unique(np.concatenate([*one, *other]), return_inverse=True)
    row = np.repeat(np.r_[: len(one), : len(other)], sizes)
    cut, n = sum(sizes[: len(one)]), len(shingles)
    column_a, row_a = column[:cut], row[:cut]
    by_column = np.argsort(column[cut:], kind="stable") + cut
    column_b, row_b = column[by_column], row[by_column]
    n_a, n_b = np.bincount(column_a, minlength=n), np.bincount(column_b, minlength=n)
    common = np.zeros((len(one), len(other)), dtype=np.float32)

    # shingles of many sets are counted by matrix products, the others pair by pair
    wide = n_a * n_b * 256 >= common.size
    places = np.cumsum(wide) - 1
    for start in range(0, int(wide.sum()), 1024):
        sides = []
        for columns, rows, count in ((column_a, row_a, len(one)), (column_b, row_b, len(other))):
            place = places[columns] - start
            held = wide[columns] & (place >= 0) & (place < 1024)
            side = np.zeros((count, 1024), dtype=np.float32)
            side[rows[held], place[held]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    first_b = np.cumsum(n_b) - n_b
    thin = np.flatnonzero(~wide[column_a] & (n_b[column_a] > 0))
    ends = np.cumsum(n_b[column_a[thin]])
    for part in np.split(thin, np.searchsorted(ends, np.arange(1, (ends[-1] if len(ends) else 0) // 2_000_000 + 1) * 2_000_000)):
        times = n_b[column_a[part]]
        met = np.arange(times.sum()) + np.repeat(first_b[column_a[part]] - np.cumsum(times) + times, times)
        np.add.at(common.reshape(-1), np.repeat(row_a[part], times) * len(other) + row_b[met], np.float32(1))
    return common


def count_links(links: DataFrame, members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """set_id, n_links: how many other sets each set of a group is similar to.

    ``links`` connect the groups in ``members`` (set_id, component). Where they join all
    pairs of a group, nothing is left to count. The sets of other groups are dealt into
    blocks, and each pair of blocks is compared on its own and adds one number per set.
    """

    def compare(block: pa.Table) -> pa.Table:
        names, own = block.column("set_id").to_numpy(), block.column("block").to_numpy()
        sets = list(shingle_sets(texts_of(block)))
        sizes = np.array([len(s) for s in sets])
        one, other = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        if block.column("low")[0] != block.column("high")[0] and own.min() == own.max():
            return pa.table({"set_id": names[:0], "n_links": names[:0]})  # the other block is empty
        similar = linked(
            shared_counts([sets[i] for i in one], [sets[i] for i in other]), sizes[one][:, None], sizes[other]
        )
        if own.min() == own.max():
            return pa.table({"set_id": names, "n_links": similar.sum(axis=1) - 1})
        return pa.table({
            "set_id": names[np.r_[one, other]], "n_links": np.r_[similar.sum(axis=1), similar.sum(axis=0)]
        })

    pairs = links.join(members, links.a == members.set_id).groupBy("component").agg(F.count("*").alias("n_pairs"))
    groups = (
        members.join(classes, "set_id")
        .groupBy("component")
        .agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("n_shingles"))
        .join(pairs, "component")
        .select(
            "component", "n_sets", (F.col("n_pairs") * 2 == F.col("n_sets") * (F.col("n_sets") - 1)).alias("whole"),
            F.ceil(F.greatest(F.col("n_sets") / BLOCK_SETS, F.col("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
        )
    )
    placed = members.join(groups, "component")
    counted = (
        placed.where("not whole")
        .withColumn("block", F.expr("pmod(set_id, blocks)"))
        .join(texts, "set_id")
        .withColumn("met", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("component", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
                "block", "set_id", "text")
        .groupBy("component", "low", "high")
        .applyInArrow(compare, "set_id bigint, n_links bigint")
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return placed.where("whole").select("set_id", (F.col("n_sets") - 1).alias("n_links")).union(counted)


def similar_groups(docs: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_links.

    ``docs`` needs doc_id and text; other columns are ignored. component_id is the
    smallest doc_id that links reach, the document's own included. n_links counts all
    other distinct shingle sets that are similar to the document's. Missing and empty texts have no shingles and are linked with nothing. Documents without an
    id are grouped with equal ones only. Rows that repeat an id are treated as separate
    documents.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sets = store(describe_sets(docs), "shingle-sets")
    classes = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")
    )
    compared = store(compare_entries(index_prefixes(docs, frequent_shingles(docs, store))), "compared-sets")

    def check(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        texts = store(texts_of_sets(docs, pairs, classes), "similar-texts")
        return store(checked_links(pairs, texts), "similar-links"), texts

    links, texts = check(store(candidate_pairs(compared), "similar-pairs"))
    members = connected_components(links, store)
    separated = store(separated_pairs(compared, members), "similar-pairs")
    if not separated.isEmpty():
        more_links, more_texts = check(separated)
        links = links.union(more_links)
        texts = texts.union(more_texts.join(texts, "set_id", "left_anti"))
        members = connected_components(links, store)
    n_links = count_links(links, members, classes, texts)
    named = classes.drop("n_shingles").join(members, "set_id", "left").join(n_links, "set_id", "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return sets.join(named.join(smallest, "component"), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
