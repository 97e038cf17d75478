"""Exact duplicates found by exchanging compressed fingerprints instead of texts.

Every task sorts the short hashes of its documents, cuts them by owner (a range of hash values) and sends
each owner one Golomb-coded list. An owner answers each list with a bitmap of the hashes that also occur
elsewhere. Only documents marked in a bitmap have their text shuffled, and there the texts themselves are
compared, so a hash collision can never join two different texts.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.names import free_names
from tillflow.session import materialize

FINGERPRINT_BITS = 48
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HEADER = "<QBQ"


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted non-negative integers by their gaps: quotients in unary, then all remainders in k bits."""
    if not len(values):
        return struct.pack(HEADER, 0, 0, 0)
    gaps = np.diff(values.astype(np.int64), prepend=0)
    k = max(0, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.ones(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 0
    rest = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8)
    return struct.pack(HEADER, len(values), k, len(unary)) + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    n, k, unary_bits = struct.unpack_from(HEADER, code)
    if not n:
        return np.empty(0, np.int64)
    split = struct.calcsize(HEADER) + (unary_bits + 7) // 8
    unary = np.unpackbits(np.frombuffer(code[struct.calcsize(HEADER):split], np.uint8), count=unary_bits)
    quotients = np.diff(np.flatnonzero(unary == 0), prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(code[split:], np.uint8), count=n * k).reshape(n, k).astype(np.int64)
    return np.cumsum((quotients << k) + (rest << np.arange(k)).sum(axis=1))


def _sender(owner_bits: int, rows_per_list: int):
    """Build the task that turns documents into one coded list per owner, beside what stays with the sender."""

    def flush(ids: list, digests: list[bytes], part: int, number: int) -> pa.RecordBatch:
        keys = np.frombuffer(b"".join(d[:8] for d in digests), ">u8") >> np.uint64(64 - FINGERPRINT_BITS)
        order = np.argsort(keys, kind="stable")
        keys = keys[order].astype(np.int64)
        shift = FINGERPRINT_BITS - owner_bits
        owners, starts = np.unique(keys >> shift, return_index=True)
        out: dict[str, list] = {c: [] for c in ("sender", "owner", "code", "ids", "digests", "slots", "again")}
        for owner, a, b in zip(owners.tolist(), starts, [*starts[1:], len(keys)]):
            own, slots, counts = np.unique(keys[a:b], return_inverse=True, return_counts=True)
            out["sender"].append(f"{part}-{number}")
            out["owner"].append(owner)
            out["code"].append(golomb_encode(own - (owner << shift)))
            out["ids"].append([ids[i] for i in order[a:b]])
            out["digests"].append(b"".join(digests[i] for i in order[a:b]))
            out["slots"].append(slots.astype("<i4").tobytes())
            out["again"].append(np.packbits(counts > 1).tobytes())
        types = [pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, digests = TaskContext.get().partitionId(), 0, [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            digests += [hashlib.sha256((t or b"").lower()).digest() for t in batch.column(1).to_pylist()]
            if len(ids) >= rows_per_list:
                yield flush(ids, digests, part, number)
                number, ids, digests = number + 1, [], []
        if ids:
            yield flush(ids, digests, part, number)

    return send


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """One owner's reply: for each sender a bitmap of the hashes that other senders hold too."""
    decoded = [golomb_decode(c) for c in lists["code"]]
    values, counts = np.unique(np.concatenate(decoded), return_counts=True)
    shared = values[counts > 1]
    marks = [np.packbits(np.isin(d, shared, assume_unique=True)).tobytes() for d in decoded]
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"], "elsewhere": marks})


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document again, with whether its hash occurs more than once."""
    for batch in batches:
        for row in batch.to_pylist():
            n = len(row["ids"])
            both = np.frombuffer(row["again"], np.uint8) | np.frombuffer(row["elsewhere"], np.uint8)
            suspect = np.unpackbits(both).astype(bool)[np.frombuffer(row["slots"], "<i4")]
            digests = [row["digests"][32 * i: 32 * i + 32].hex() for i in range(n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(digests), pa.array(suspect)],
                names=["doc_id", "text_sha256", "suspect"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hashes_per_owner: int = 1_000_000, rows_per_list: int = 200_000) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z, and name the one that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. A null text counts as empty. A null id is the smallest.
    Of rows that repeat both id and text exactly one is kept. An empty table gives no rows; columns other
    than the two named are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    owner_bits = max(0, (docs.count() // hashes_per_owner).bit_length())
    sent = materialize(texts.withColumn("body", F.col("body").cast("binary")).mapInArrow(
        _sender(owner_bits, rows_per_list),
        "sender string, owner long, code binary, ids array<long>, digests binary, slots binary, again binary"),
        "fingerprints")
    answers = sent.select("sender", "owner", "code").groupBy("owner").applyInPandas(
        _answer, "sender string, owner long, elsewhere binary")
    marked = materialize(sent.drop("code").join(answers, ["sender", "owner"]).mapInArrow(
        _spread, "doc_id long, text_sha256 string, suspect boolean"), "marked")

    wanted = materialize(marked.where("suspect").select(F.col("doc_id").alias("wanted_id")).distinct(), "suspects")
    same = F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    # Other texts of a repeated id are verified along with the suspect one.
    single = marked.where(~F.col("suspect")).join(wanted, same, "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    body = F.translate(F.coalesce("body", F.lit("")), UPPER, LOWER)
    suspects = materialize(
        texts.join(wanted, same, "left_semi")
        .select("doc_id", body.alias("body"), F.monotonically_increasing_id().alias("row")), "suspect-texts")
    key = [F.xxhash64("body").alias("body_hash"), "body"]
    # Written apart, so that adaptive execution can split the join where one text has very many copies.
    groups = materialize(suspects.groupBy(*key).agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size")), "equal-texts")
    verified = suspects.select("doc_id", "row", *key).join(groups, ["body_hash", "body"]).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"), F.sha2("body", 256).alias("text_sha256"))
    return single.unionByName(verified)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns unchanged; ids as in ``exact_duplicates``."""
    copy_id, copy_text, stays = free_names(docs, "copy_id", "copy_text", "stays")
    found = materialize(exact_duplicates(docs).where("group_size > 1").select("doc_id", "text_sha256", "kept"), "copies")
    # By id and text, since an id that is null or repeated stands for several texts.
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), 256)
    same = F.col("doc_id").eqNullSafe(F.col(copy_id)) & (digest == F.col(copy_text))
    copies = found.groupBy(F.col("doc_id").alias(copy_id), F.col("text_sha256").alias(copy_text)).agg(F.max("kept").alias(stays))
    others = docs.join(copies, same, "left_anti")
    stay = docs.join(copies.where(F.col(stays)), same, "left_semi").withColumn(copy_text, digest).dropDuplicates(["doc_id", copy_text])
    return others.unionByName(stay.drop(copy_text))
