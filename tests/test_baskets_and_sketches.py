"""Itemsets and rules against a brute-force count; sketches against exact counts within their bounds."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from conftest import duck

from tillflow.plans import approx, baskets
from tillflow.sources.receipts import read_receipt_lines

ACCEPTED = """
SELECT * FROM receipt_lines WHERE CLI_ID IS NOT NULL AND TICKET_ID IS NOT NULL AND MOIS_VENTE IS NOT NULL
  AND FAMILLE IS NOT NULL AND LIBELLE IS NOT NULL AND PRIX_NET IS NOT NULL AND NOT isnan(PRIX_NET)
"""


@pytest.fixture(scope="module")
def receipts(small_dir):
    rows = duck(small_dir).execute(
        f"SELECT DISTINCT CLI_ID, MOIS_VENTE, TICKET_ID, FAMILLE, LIBELLE FROM ({ACCEPTED})").fetchall()
    out: dict = {}
    for c, m, t, f, lab in rows:
        out.setdefault((c, m, t), set()).add((f, lab))
    return [frozenset(s) for s in out.values()]


def brute_force_sets(receipts, min_count):
    """Level-by-level counting of every candidate set directly over the receipts."""
    found = {}
    level = {frozenset([p]) for r in receipts for p in r}
    while level:
        counts = {s: sum(1 for r in receipts if s <= r) for s in level}
        keep = {s: n for s, n in counts.items() if n >= min_count}
        found.update(keep)
        items = sorted({p for s in keep for p in s})
        level = {a | frozenset([p]) for a in keep for p in items if p not in a}
        level = {s for s in level if all(frozenset(x) in keep for x in combinations(s, len(s) - 1))}
    return found


def test_frequent_itemsets_equal_brute_force(spark, small_dir, receipts):
    want = brute_force_sets(receipts, 0.001 * len(receipts))
    got = {}
    for r in baskets.frequent_itemsets(spark, small_dir).collect():
        items = [(x.famille, x.libelle) for x in r["items"]]
        assert items == sorted(items) and r["size"] == len(items)
        assert math.isclose(r.support, r.receipts / len(receipts))
        got[frozenset(items)] = r.receipts
    assert got == want
    for s, n in got.items():
        for sub in combinations(s, len(s) - 1):
            if sub:
                assert got[frozenset(sub)] >= n


def test_association_rules_follow_from_itemsets(spark, small_dir, receipts):
    sets = brute_force_sets(receipts, 0.001 * len(receipts))
    n = len(receipts)
    want = {}
    for s, cnt in sets.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = s - {y}
            conf = cnt / sets[ante]
            if conf >= 0.2:
                want[(tuple(sorted(ante)), y)] = (cnt, conf, conf / (sets[frozenset([y])] / n))
    got = {}
    for r in baskets.association_rules(spark, small_dir).collect():
        key = (tuple((x.famille, x.libelle) for x in r.antecedent), (r.consequent_famille, r.consequent_libelle))
        got[key] = (r.receipts, r.confidence, r.lift)
    assert set(got) == set(want)
    for k, (cnt, conf, lift) in want.items():
        assert got[k][0] == cnt and math.isclose(got[k][1], conf) and math.isclose(got[k][2], lift)


def test_pairs_of_small_made_up_receipts(spark):
    # Made-up receipts: one line repeated, one with a null price, one product under two families.
    rows = [
        (1, 1, 10, 1, "A", "x", 1.0), (2, 1, 10, 1, "A", "x", 1.0), (3, 1, 10, 1, "B", "y", 2.0),
        (4, 2, 11, 1, "A", "x", 1.5), (5, 2, 11, 1, "B", "y", float("nan")), (6, 2, 11, 1, "C", "y", 2.0),
        (7, 3, 12, 2, "A", "x", 1.0), (8, 3, 12, 2, "B", "y", 2.0), (9, 3, 12, 2, "C", "y", 2.0),
    ]
    df = spark.createDataFrame(rows, "SRC_POS bigint, CLI_ID bigint, TICKET_ID bigint, MOIS_VENTE int, "
                                     "FAMILLE string, LIBELLE string, PRIX_NET double")
    got = sorted(tuple(r)[:5] for r in baskets.pairs(df, 2).collect())
    assert got == [("A", "x", "B", "y", 2), ("A", "x", "C", "y", 2)]


def test_distinct_clients_within_five_percent(spark, small_dir):
    exact = dict(duck(small_dir).execute(
        f"SELECT MOIS_VENTE, count(DISTINCT CLI_ID) FROM ({ACCEPTED}) GROUP BY 1").fetchall())
    got = {r.month: r.clients for r in approx.approx_distinct_clients_by_month(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_price_quantiles_within_rank_tolerance(spark, small_dir):
    prices: dict = {}
    for f, p in duck(small_dir).execute(f"SELECT FAMILLE, PRIX_NET FROM ({ACCEPTED})").fetchall():
        prices.setdefault(f, []).append(p)
    got = {r.famille: r for r in approx.approx_price_quantiles_by_family(spark, small_dir).collect()}
    assert set(got) == set(prices)
    for f, vals in prices.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[f].p50), (0.9, got[f].p90), (0.99, got[f].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_products_within_bounds(spark, small_dir):
    counts = Counter()
    for f, lab in duck(small_dir).execute(f"SELECT FAMILLE, LIBELLE FROM ({ACCEPTED})").fetchall():
        counts[(f, lab)] += 1
    total = sum(counts.values())
    got = approx.approx_top_products(spark, small_dir).collect()
    assert len(got) == min(20, len(counts)) and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.lines - counts[(r.famille, r.libelle)]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    returned = {(r.famille, r.libelle) for r in got}
    for p, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert p in returned


def test_sample_keeps_whole_receipts_and_repeats(spark, small_dir):
    from tillflow.functions.rules import accepted

    a = approx.sample_receipts_by_month(spark, small_dir, seed=7).collect()
    b = approx.sample_receipts_by_month(spark, small_dir, seed=7).collect()
    assert sorted(r.SRC_POS for r in a) == sorted(r.SRC_POS for r in b)
    kept = {(r.CLI_ID, r.MOIS_VENTE, r.TICKET_ID) for r in a}
    ok = read_receipt_lines(spark, small_dir).where(accepted()).collect()
    assert {r.SRC_POS for r in a} == {r.SRC_POS for r in ok if (r.CLI_ID, r.MOIS_VENTE, r.TICKET_ID) in kept}


def test_sample_rate_per_month(spark, small_dir):
    from pyspark.sql import functions as F

    from tillflow.functions.rules import accepted
    ok = read_receipt_lines(spark, small_dir).where(accepted())
    receipts = ok.select("CLI_ID", "MOIS_VENTE", "TICKET_ID").distinct()
    n_by_month = {r[0]: r[1] for r in receipts.groupBy("MOIS_VENTE").count().collect()}
    kept = approx.sample_receipts(ok, 0.01, 3).select("CLI_ID", "MOIS_VENTE", "TICKET_ID").distinct()
    k_by_month = {r[0]: r[1] for r in kept.groupBy("MOIS_VENTE").agg(F.count(F.lit(1))).collect()}
    for m, n in n_by_month.items():
        assert abs(k_by_month.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
