"""Manifest: the tree and its proofs compared with building both whole."""

from hashlib import sha256

import pytest

from tillflow.llm import manifest
from tillflow.llm.manifest import leaf_digest, verify_rows


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each leaf its run of neighbours at every level with the leaf's own branch left out."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for leaf, i in enumerate(at):
            paths[leaf].append((runs[i // 8][:i % 8], runs[i // 8][i % 8 + 1:]))
        at = [i // 8 for i in at]
        nodes = [h("".join(r)) for r in runs]
    return nodes[0], paths


@pytest.mark.parametrize("block", [8, 4096])
def test_against_whole_trees(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    sizes = {None: 9, "": 1, "de": 64, "en": 65 if block == 8 else 4200, "é": 8, "zz": 513 if block == 8 else 30, **{f"x{i}": 2 for i in range(7)}}
    rows = [(i * 10 + k, lang, h(f"{lang}{i}")) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows[0] = (None, None, rows[0][2])
    leaves = spark.createDataFrame([(i, g, leaf, h("other") if i and i % 5 == 0 else leaf) for i, g, leaf in rows],
                                   "doc_id long, grp string, leaf string, claimed string").selectExpr("*", "1 pos", "2 tree", "3 id").repartition(6)
    trees, wanted = {}, {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[lang] = mine, *climb([r[2] for r in mine])
    root, above = climb([top for _, top, _ in trees.values()])
    for (mine, top, paths), upper in zip(trees.values(), above):
        for (doc_id, _, leaf), path in zip(mine, paths):
            folded = h("other") if doc_id and doc_id % 5 == 0 else leaf
            for left, right in path + upper:
                folded = h("".join([*left, folded, *right]))
            wanted[doc_id] = (leaf, top, root, h("".join(x for left, right in path + upper for x in left + right)), folded, folded == root)
    assert {r["doc_id"]: tuple(r)[1:] for r in verify_rows(leaves).collect()} == wanted


def test_small_and_repeated(spark):
    schema = "doc_id long, grp string, leaf string, claimed string"
    assert verify_rows(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in verify_rows(spark.createDataFrame([(1, None, "a", "a")], schema)).collect()] == [(1, "a", "a", "a", h(""), "a", True)]
    same = verify_rows(spark.createDataFrame([(1, "x", "a", "a"), (1, "x", "a", "a"), (None, "x", "b", "a")], schema)).collect()
    assert {r["root"] for r in same} == {h("baa")} and sorted(r["verified"] for r in same) == [False, True, True]


def test_leaf_digests(spark):
    df = spark.createDataFrame([(7, "é", None)], "a int, b string, c string")
    assert df.select(leaf_digest(*(df[c] for c in "abc")).alias("h")).first()["h"] == h("1:72:é-")
