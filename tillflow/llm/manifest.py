"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Rows are leaves of one tree per group, in the order of their ids; the roots of the groups are leaves of a last tree.
Every eight neighbours have one parent. A tree is cut into superblocks of 4,096 neighbours. Going up, each superblock
is reduced to one node, which is a leaf of the next tier. Going down, a superblock meets the nodes outside it that its
rows need, and one task finishes its proofs and folds them. No task sees more than a superblock.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.keys import dense_ids
from tillflow.session import materialize

FAN = 8
BLOCK = FAN**4
NODES = "tree long, pos long, n long, digest string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def reduce_block(leaves: list[str], whole_tree: bool) -> list[list[str]]:
    """The nodes of a superblock, level by level up to its top. A superblock of a larger tree always has all its levels."""
    found = [leaves]
    while len(found[-1]) > 1 if whole_tree else FAN ** len(found) <= BLOCK:
        below = found[-1]
        found.append([digest("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
    return found


def block_paths(nodes: list[list[str]], outer: list[str]) -> list[list[str]]:
    """For each leaf of a superblock what stands left and right of its branch, level by level up to the root."""
    paths = [outer]
    for level in reversed(nodes[:-1]):
        runs = [level[i:i + FAN] for i in range(0, len(level), FAN)]
        paths = [["".join(run[:k]), "".join(run[k + 1:]), *path] for run, path in zip(runs, paths) for k in range(len(run))]
    return paths


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its path."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest(left + leaf + right)
    return leaf


def _top(rows: pd.DataFrame) -> pd.DataFrame:
    rows, n = rows.sort_values("pos"), rows["n"].iloc[0]
    top = reduce_block(rows["digest"].tolist(), n <= BLOCK)[-1][0]
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "pos": rows["pos"].iloc[:1] // BLOCK, "n": -(-n // BLOCK), "digest": top})


def _paths(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("pos")
    nodes = reduce_block(rows["digest"].tolist(), rows["n"].iloc[0] <= BLOCK)
    return rows[["tree", "pos"]].assign(path=block_paths(nodes, list(outer["path"].iloc[0])))


def _verify(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows, above = rows.sort_values("pos"), outer.iloc[0]
    paths = block_paths(reduce_block(rows["digest"].tolist(), rows["n"].iloc[0] <= BLOCK), list(above["path"]))
    folded = [fold(leaf, path) for leaf, path in zip(rows["claimed"], paths)]
    return pd.DataFrame({
        "doc_id": rows["doc_id"].astype("Int64"), "leaf": rows["digest"], "subroot": above["subroot"], "root": above["root"],
        "proof_sha256": [digest("".join(path)) for path in paths], "folded_root": folded, "verified": [f == above["root"] for f in folded]})


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of some trees, from their leaves up, and the root of each tree."""
    tiers = [nodes]
    while True:
        largest = tiers[-1].agg(F.max("n")).first()[0] or 0
        above = materialize(tiers[-1].select("tree", "pos", "n", "digest").groupBy("tree", _block()).applyInPandas(_top, NODES), "tier")
        if largest <= BLOCK:
            return tiers, above
        tiers.append(above)


def _block() -> Column:
    return F.floor(F.col("pos") / BLOCK).alias("block")


def _meet(tier: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Bring every superblock of a tier together with what it needs from outside, the path of its own node."""
    return tier.groupBy("tree", _block()).cogroup(outer.groupBy("tree", F.col("pos").alias("block"))).applyInPandas(finish, schema)


def _descend(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Paths of the nodes of every tier but the lowest, one tier after the other."""
    for tier in reversed(tiers[1:]):
        outer = materialize(_meet(tier, outer, _paths, "tree long, pos long, path array<string>"), "paths")
    return outer


def verify_rows(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check each row's claimed digest against it.

    ``leaves`` has ``doc_id``, ``grp`` (string), ``leaf`` and ``claimed`` (both hex digests). Returns one row per leaf: ``doc_id``,
    ``leaf``, ``subroot`` of its group, ``root``, ``proof_sha256`` (digest of all nodes beside its branch), ``folded_root`` (what follows from
    the claimed digest and those nodes) and ``verified``. Groups are ordered by name, null first; rows by id, null first, and then
    by digest, so equal rows are interchangeable. A group of one row is its own root. No rows give no result.
    """
    # A null group comes before the one named by the empty string.
    named = leaves.select("doc_id", F.coalesce(F.concat(F.lit("="), "grp"), F.lit("")).alias("grp"), F.col("leaf").alias("digest"), "claimed")
    numbered = materialize(dense_ids(named, ["grp", "doc_id", "digest"]), "leaves")
    groups = numbered.groupBy("grp").agg(F.min("id").alias("tree"), F.count("*").alias("n"))
    tiers, subroots = _climb(numbered.join(groups, "grp").select("tree", (F.col("id") - F.col("tree")).alias("pos"), "n", "digest", "doc_id", "claimed"))

    ranked = materialize(dense_ids(subroots.select(F.col("tree").alias("grp_tree"), "digest"), ["grp_tree"], start=0), "subroots")
    n_groups = ranked.count()
    top = ranked.select(F.lit(0).cast("long").alias("tree"), F.col("id").alias("pos"), F.lit(n_groups).cast("long").alias("n"), "digest")
    top_tiers, root = _climb(top)
    root_digest = root.select(F.col("digest").alias("root"))
    start = root.select("tree", "pos", F.array().cast("array<string>").alias("path"))
    above = _meet(top_tiers[0], _descend(top_tiers, start), _paths, "tree long, pos long, path array<string>")
    # One row each per group and for the whole dataset.
    per_group = materialize(ranked.join(above.select(F.col("pos").alias("id"), "path"), "id").join(F.broadcast(root_digest)).select(
        F.col("grp_tree").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root"), "group-proofs")

    outer = _descend(tiers, per_group.select("tree", "pos", "path"))
    outer = outer.join(per_group.select("tree", "subroot", "root"), "tree")
    return _meet(tiers[0], outer, _verify, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
