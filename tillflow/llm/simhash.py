"""Near-duplicate documents by SimHash, with candidates found by pigeonring filtering.

A fingerprint is cut into ``d + 1`` segments that form a ring, where ``d`` is the largest distance that links.
If two fingerprints differ in at most ``d`` bits, some segment starts a chain whose differences, summed over its
first ``l`` segments, never exceed ``l * d / (d + 1)``. The first segment of the chain is then equal and the next
differs in at most one bit, so one of its halves is equal as well. These two facts make the join key; the rest of
the chain prunes what shares a key, and its last link is the full distance check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.names import free_names
from tillflow.operators.keys import row_key
from tillflow.session import materialize

#: For each byte value, eight byte lanes holding its bits, lowest first.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view("<u8").ravel()


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], "<u8")
    lanes = LANES[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # 255 ones fit a lane
    ones = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "mark"])

    return run


def segments(max_distance: int) -> list[tuple[int, int]]:
    """Start and width in bits of each segment."""
    cuts = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits(start: int, width: int):
    return F.shiftrightunsigned("mark", start).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))


def _keys(max_distance: int):
    """Array of (chain start, key) under which a fingerprint meets all that it can link to."""
    parts = segments(max_distance)
    out = []
    for i, (start, width) in enumerate(parts):
        following, size = parts[(i + 1) % len(parts)]
        halves = [(following, size // 2), (following + size // 2, size - size // 2)] if len(parts) > 1 else [(0, 0)]
        for h, half in enumerate(halves):
            out.append(F.struct(F.lit(2 * i + h).alias("chain"), _bits(start, width).alias("equal"), _bits(*half).alias("half")))
    return F.array(*out)


def chain_holds(a: np.ndarray, b: np.ndarray, first: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether the chain from segment ``first`` stays within its budget at every length, the whole ring included."""
    parts = segments(max_distance)
    differ, total, good = a ^ b, np.zeros(len(a), np.int64), np.ones(len(a), bool)
    starts = np.array([s for s, _ in parts], np.uint64)
    masks = np.array([(1 << w) - 1 for _, w in parts], np.uint64)
    for length in range(1, len(parts) + 1):
        at = (first + length - 1) % len(parts)
        total += np.bitwise_count((differ >> starts[at]) & masks[at])
        good &= total * len(parts) <= length * max_distance
    return good


def spanning_links(bucket: np.ndarray, chain: np.ndarray, marks: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs of positions that link all fingerprints which are connected within a bucket; ``bucket`` is sorted.

    Compares each row with the one 1, 2, 3 ... places on, all buckets at once, and keeps only links between
    rows that earlier links have not joined yet, so a bucket of n rows gives at most n - 1 links.
    """
    root, links = np.arange(len(marks)), []
    left, step = np.arange(len(marks)), 0
    while len(left):
        step += 1
        left = left[left + step < len(marks)]
        left = left[bucket[left] == bucket[left + step]]
        apart = left[root[left] != root[left + step]]
        near = apart[chain_holds(marks[apart], marks[apart + step], chain[apart], max_distance)]
        for a in near.tolist():
            x, y = a, a + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((a, a + step))
        while len(near) and not np.array_equal(up := root[root], root):
            root = up
    return links


def _link(max_distance: int, chunk: int = 500_000):
    """Task over rows sorted by bucket: emits the links of each bucket, holding one run of buckets at a time."""

    def links(table: pa.Table) -> pa.RecordBatch:
        cols = [table.column(c).to_numpy() for c in ("chain", "equal", "half", "block", "mark")]
        new = np.ones(table.num_rows, bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in cols[:4]], axis=0)
        pairs = spanning_links(np.cumsum(new), cols[0] // 2, cols[4].view(np.uint64), max_distance)
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(cols[4][ends[:, 0]]), pa.array(cols[4][ends[:, 1]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= chunk:
                table = pa.Table.from_batches(held).combine_chunks()
                last = table.slice(table.num_rows - 1).to_pylist()[0]
                same = np.all([table.column(c).to_numpy() == last[c] for c in ("chain", "equal", "half", "block")], axis=0)
                cut = int(np.flatnonzero(same)[0])
                if cut:
                    yield links(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held).combine_chunks())

    return run


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_distance: int = 3, bucket_rows: int = 20_000) -> DataFrame:
    """Fingerprint every document and group those connected by differences of at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id of the group. Texts are lower-cased (A-Z) and cut at white space; one with fewer words than a shingle
    is a single shingle; a null text or one without words has fingerprint zero and links like any other. Rows
    with equal fingerprints share a group whatever their number; a null id gets the group of its fingerprint.
    A bucket of over ``bucket_rows`` fingerprints is dealt out as pairs of blocks, so none has to fit one task.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    marks = materialize(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, mark long"), "simhash")
    distinct = materialize(marks.groupBy("mark").agg(F.min("doc_id").alias("rep")), "marks")

    keyed = distinct.select("mark", F.explode(_keys(max_distance)).alias("key")).select("key.*", "mark")
    bucket = ["chain", "equal", "half"]
    full = materialize(keyed.groupBy(bucket).count().where(F.col("count") > bucket_rows).select(
        *bucket, F.ceil(2 * F.col("count") / bucket_rows).cast("int").alias("blocks")), "full-buckets")
    own = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = keyed.join(full, bucket, "left").select(
        *bucket, "mark", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("block"))
    links = dealt.repartition(*bucket, "block").sortWithinPartitions(*bucket, "block", "mark").mapInArrow(
        _link(max_distance), "a long, b long")

    # Fingerprints are the nodes, so that one which only rows without an id hold still connects its neighbours.
    grouped = distinct.join(connected_components(links), F.col("mark") == F.col("node"), "left").select(
        "mark", "rep", F.coalesce("component", "mark").alias("group"))
    groups = grouped.select("mark", "group").join(grouped.groupBy("group").agg(F.min("rep").alias("component_id")), "group")
    return marks.join(groups, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents with one, that of the smallest id, left of each group of near duplicates; columns unchanged.

    A null id is the largest. Rows that repeat both id and text count as one document and stay or go together.
    """
    key, (stays,) = row_key("doc_id", "text"), free_names(docs, "stays")
    groups = simhash_groups(docs.select(key.alias("doc_id"), "text"), **options).select(F.col("doc_id").alias("member"), "component_id")
    ids = docs.select(key.alias("key"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    first = F.min(F.struct("unnamed", "doc_id", "key"))["key"]
    stay = materialize(groups.join(ids, F.col("member") == F.col("key")).groupBy("component_id").agg(first.alias(stays)), "near-kept")
    return docs.join(stay, key == F.col(stays), "left_semi")
