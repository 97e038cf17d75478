"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target in words, so each of its documents should be taken a fractional number of times. The
fractions are rounded in pairs: words move at random from one document's fraction to the other's until one of
the two is a whole number of copies, which leaves the expected copies of every document and the words of the
source unchanged. What stays fractional at the end of a block of documents moves up a reduction tree.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.names import free_names
from tillflow.operators.keys import dense_ids, row_key
from tillflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
ROUNDED = "doc_id long, size long, whole long, part double, source string, class int, block long, settled boolean"


def _chance(seed: int, *names) -> float:
    """A number in [0, 1) that depends on the names alone, so that a rerun draws the same."""
    digest = hashlib.blake2b(repr((seed, *names)).encode(), digest_size=8).digest()
    return int.from_bytes(digest) / 2**64


def pivot(ids: list, sizes: list[int], parts: list[float], seed: int) -> tuple[list[int], int | None]:
    """Round fractions in pairs, keeping the sum of size times fraction.

    Returns the rounded fractions (0 or 1) and the position of the one that is still fractional, if any; its
    fraction is updated in ``parts``.
    """
    out, open_at = [0] * len(ids), None
    for j in range(len(ids)):
        if parts[j] <= 1e-12 or parts[j] >= 1 - 1e-12:
            out[j] = round(parts[j])
        elif open_at is None:
            open_at = j
        else:
            i = open_at
            up = min((1 - parts[i]) * sizes[i], parts[j] * sizes[j])  # words that can move from j to i
            down = min(parts[i] * sizes[i], (1 - parts[j]) * sizes[j])
            move = up if _chance(seed, ids[i], ids[j]) * (up + down) < down else -down
            parts[i] += move / sizes[i]
            parts[j] -= move / sizes[j]
            open_at = None
            for k in (i, j):
                if 1e-12 < parts[k] < 1 - 1e-12:
                    open_at = k
                else:
                    out[k] = round(parts[k])
    return out, open_at


def _round_block(seed: int, spare: int):
    """Task that rounds one block; the last ``spare`` fractions stay open beside the one that pivoting leaves."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "size"], na_position="first", ignore_index=True)
        parts = block["part"].tolist()
        ids = [None if pd.isna(i) else int(i) for i in block["doc_id"]]
        open_at = [i for i, p in enumerate(parts) if p > 0][-spare:] if spare else []
        n = open_at[0] if open_at else len(parts)
        done, left = pivot(ids[:n], block["size"].tolist()[:n], parts, seed)
        open_at += [left] if left is not None else []
        block["whole"] += done + [0] * (len(parts) - n)
        block["settled"] = ~block.index.isin(open_at)
        block["part"] = [0.0 if ok else p for ok, p in zip(block["settled"], parts)]
        return block

    return run


def _settle(rest: pd.DataFrame) -> pd.DataFrame:
    """Round the last fractions of a source from the longest document to the shortest.

    What rounding one of them adds or loses in words is passed on to the fraction of the next.
    """
    rest = rest.sort_values(["size", "doc_id"], ascending=False, ignore_index=True)
    done, owed = [], 0.0
    for size, part in zip(rest["size"], rest["part"]):
        owed += size * part
        done.append(int(2 * owed >= size))
        owed -= size * done[-1]
    rest["whole"] += done
    rest["part"], rest["settled"] = 0.0, True
    return rest


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Share all words among the sources by weight, none above ``most`` times its own.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code-point order, a null one last, take the
    weights in turn. What a source cannot take goes to the others by weight, until none is above its limit.
    Returns ``source``, ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_ids(totals, [F.col("source").asc_nulls_last()], "place")
    turn = F.array(*map(F.lit, weights))[((F.col("place") - 1) % len(weights)).cast("int")]
    table = materialize(ranked.select("source", "source_size", turn.alias("weight")), "sources")
    limit, words = most * F.col("source_size"), table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = limit <= F.col("weight") * F.lit(level)
        n, taken, weight = table.agg(F.count_if(above), F.sum(F.when(above, limit).otherwise(0)),
                                     F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        if n == full or not weight:
            break
        full, level = n, (words - taken) / weight
    return table.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 7,
                block_rows: int = 50_000, fan_in: int = 64, spare: int = 3) -> DataFrame:
    """Decide how often a mix takes each document, so that each source comes near its target in words.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (copies times size). No document is taken more than ``most`` times; reruns agree. A null
    text has no words; documents without words are taken as often as their source's share, rounded down.
    A null source is a source of its own. Rows with null or repeated ids are rounded like any other.
    """
    sized = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        # Rows without an id are told apart by their text.
        F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(F.col(id_col).cast("long"))).alias("spread")), "sizes")
    targets = materialize(source_targets(sized, weights, most), "targets")
    n_blocks = sized.count() // block_rows + 1

    same = F.col("source").eqNullSafe(F.col("of"))
    goals = targets.withColumnRenamed("source", "of")
    share = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(F.lit(1.0))
    open_rows = (sized.join(goals, same).withColumn("share", share).select(
        "doc_id", "size", F.floor(F.col("share") + 1e-12).alias("whole"),
        F.when(F.col("size") > 0, F.greatest(F.lit(0.0), F.col("share") - F.floor(F.col("share") + 1e-12))).otherwise(0.0).alias("part"),
        "source", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int").alias("class"),
        F.pmod("spread", F.lit(n_blocks)).alias("block"), F.lit(False).alias("settled")))
    done = []
    while True:
        level = materialize(open_rows.groupBy("source", "class", "block").applyInPandas(_round_block(seed, spare if n_blocks == 1 else 0), ROUNDED), "rounded")
        done.append(level.where("settled"))
        open_rows = level.where("not settled")
        if n_blocks == 1:
            break
        n_blocks = -(-n_blocks // fan_in)
        open_rows = open_rows.withColumn("block", F.pmod("block", F.lit(n_blocks)))
    done.append(open_rows.groupBy("source").applyInPandas(_settle, ROUNDED))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    return rows.join(goals, same).select(
        "doc_id", "source", "size", "source_size", "target", F.col("whole").alias("copies"),
        (F.col("whole") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is to be repeated.

    An input column ``copies`` is replaced. Nulls count as in ``mix_sources``; rows equal in id, text and source get the same number.
    """
    key, (taken_key, n_copies) = row_key("doc_id", "text", "source"), free_names(docs, "taken_key", "n_copies")
    plan = mix_sources(docs.select(key.alias("doc_id"), "text", "source")).where("copies > 0").groupBy(
        F.col("doc_id").alias(taken_key)).agg(F.max("copies").alias(n_copies))
    joined = docs.join(plan, key == F.col(taken_key)).drop(taken_key)
    return joined.drop("copies").withColumnRenamed(n_copies, "copies")
