"""Exact duplicates: compared with grouping by hand, and round trips of the coded fingerprints."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, strategies as st

from tillflow.llm.exact_dedup import LOWER, UPPER, drop_exact_duplicates, exact_duplicates, golomb_decode, golomb_encode

ASCII_LOWER = str.maketrans(UPPER, LOWER)


@given(st.lists(st.integers(0, 2**48 - 1), max_size=50))
def test_coded_lists_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()


def test_against_grouping_by_hand(spark):
    random.seed(5)
    words = ["Été", "été", "ÉTÉ", "same", "SAME", "Same ", "", None, "long " * 30_000, "LONG " * 30_000, "\x00", "İ"]
    rows = [(i, random.choice(words) if i % 3 else f"own {i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 keep_id", "2 body", "3 suspect").repartition(7)
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(ASCII_LOWER)].append(i)
    wanted = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact_duplicates(docs, hashes_per_owner=50, rows_per_list=20).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == wanted
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_null_and_repeated_ids(spark):
    rows = [(None, "a"), (3, "A"), (3, "a"), (None, "b"), (None, "c"), (4, "x"), (4, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert sum(r["kept"] for r in found) == 5
    assert {(r["keep_id"], r["group_size"]) for r in found if r["text_sha256"] == hashlib.sha256(b"a").hexdigest()} == {(3, 3)}
    assert sorted(r["text"].lower() for r in drop_exact_duplicates(docs).collect()) == ["a", "b", "c", "x", "y"]
    assert exact_duplicates(docs.limit(0)).count() == 0 and drop_exact_duplicates(docs.limit(0)).count() == 0
