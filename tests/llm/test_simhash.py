"""SimHash: fingerprints and groups compared with plain versions that look at every shingle and every pair."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, strategies as st

from tillflow.llm.components import connected_components
from tillflow.llm.exact_dedup import LOWER, UPPER
from tillflow.llm.simhash import chain_holds, drop_near_duplicates, fingerprint, segments, simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Smallest id reachable from each id over links of at most three bits."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            least = min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3)
            if least < group[i]:
                group[i], changed = least, True
    return group


@given(st.text(st.sampled_from("aB é\t\n\x1c\x0b\x85 "), max_size=60))
def test_fingerprints(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_fingerprint_of_a_long_text():
    text = " ".join(f"w{i * i % 977}" for i in range(20_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@given(st.integers(0, 2**64 - 1), st.lists(st.integers(0, 63), max_size=5, unique=True))
def test_some_chain_holds_exactly_for_near_fingerprints(mark, flipped):
    other = mark ^ sum(1 << b for b in flipped)
    a, b = (np.full(len(segments(3)), m, np.uint64) for m in (mark, other))
    assert chain_holds(a, b, np.arange(len(a)), 3).any() == (len(flipped) <= 3)


@pytest.mark.parametrize("bucket_rows", [20_000, 6])
def test_groups_against_all_pairs(spark, bucket_rows):
    random.seed(11)
    rows = [(0, None), (1, ""), (2, " \n")]
    for i in range(3, 220):
        if i % 3 and i > 10:
            words = random.choice(rows[3:])[1].split()
            for _ in range(random.randrange(3)):
                words[random.randrange(len(words))] = "new"
            rows.append((i, " ".join(words)))
        else:
            rows.append((i, " ".join(f"w{random.randrange(5000)}" for _ in range(200))))
    marks = {i: plain_fingerprint(t) for i, t in rows}
    wanted = plain_groups(marks)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 mark", "2 rep", "3 component")
    found = simhash_groups(docs, bucket_rows=bucket_rows).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {i: (f"{marks[i]:016x}", wanted[i]) for i in marks}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(wanted.values()) and len(set(wanted.values())) < 150


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x y z")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash_groups(docs).collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash_groups(docs.limit(0)).count() == 0
    # The copy of 2 goes, but not the other text with its id.
    docs = spark.createDataFrame([(2, "a b c d"), (4, "A b c d"), (4, "p q r s"), (None, "a b c d"), (None, "x y z")], "doc_id long, text string")
    assert {tuple(r) for r in drop_near_duplicates(docs).collect()} == {(2, "a b c d"), (4, "p q r s"), (None, "x y z")}


def test_a_row_without_an_id_still_connects_its_neighbours(spark):
    random.seed(4)
    differ = lambda a, b: (fingerprint(a.encode()) ^ fingerprint(b.encode())).bit_count()
    first = " ".join(f"w{i}" for i in range(150))
    near = lambda text: " ".join(w if random.random() > 0.02 else "new" for w in text.split())
    middle = next(t for t in (near(first) for _ in range(10_000)) if 1 <= differ(first, t) <= 3)
    last = next(t for t in (near(middle) for _ in range(10_000)) if differ(middle, t) <= 3 < differ(first, t))
    docs = spark.createDataFrame([(2, first), (None, middle), (1, last)], "doc_id long, text string")
    assert {r["component_id"] for r in simhash_groups(docs).collect()} == {1}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 5), (9, 8), (3, 3)]
    random.seed(2)
    random.shuffle(edges)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, 8: 5, 9: 5}
