"""Mixing: targets compared with exact shares, what each source gives, and unbiased rounding."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

from tillflow.llm.mixing import mix_sources, mixed_documents, pivot


def shares(totals, weights=(1, 2, 3), most=3):
    """Targets by repeated resharing, in exact fractions."""
    names = sorted((s for s in totals if s is not None)) + [s for s in totals if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        rest = sum(totals.values()) - sum(most * totals[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: Fraction(most * totals[s]) if s in full else Fraction(rest * weight[s], open_weight) for s in names}
        above = {s for s in names if target[s] > most * totals[s]}
        if not above:
            return target
        full |= above


def test_targets_and_words_taken(spark):
    random.seed(4)
    rows = [(i, random.choice(["b", "B", "é", "hot", "hot", "hot", None]), "w w " * int(random.paretovariate(1))) for i in range(2500)]
    rows += [(i, "tiny", "three short words") for i in range(3000, 3010)] + [(3010, "é", None), (3011, "b", ""), (None, "b", "x y"), (7, "B", "x y"), (7, "B", "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 size", "2 block", "'z' copies")
    found = mix_sources(docs, block_rows=300, fan_in=3).collect()
    assert len(found) == len(rows)
    size = lambda t: len((t or "").split(" ")) - 1 if (t or "").endswith(" ") else len((t or "").split())
    totals = Counter()
    for _, s, t in rows:
        totals[s] += size(t)
    target, taken = shares(totals), defaultdict(int)
    for r in found:
        assert r["source_size"] == totals[r["source"]] and abs(r["target"] - float(target[r["source"]])) < 1e-6 * max(1, r["target"])
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["taken"]
    for s, words in taken.items():
        assert abs(words - target[s]) <= max(0.02 * target[s], 3), (s, words, float(target[s]))
    again = mix_sources(docs.repartition(5), block_rows=300, fan_in=3).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_rounding_is_unbiased_and_keeps_words():
    sizes, parts = [3, 1, 4, 2, 2], [0.5, 0.25, 0.125, 0.75, 0.4]
    total, wanted = [0.0] * 5, sum(s * p for s, p in zip(sizes, parts))
    for seed in range(4000):
        left = parts.copy()
        done, open_at = pivot(list(range(5)), sizes, left, seed)
        got = [left[i] if i == open_at else d for i, d in enumerate(done)]
        assert abs(sum(s * g for s, g in zip(sizes, got)) - wanted) < 1e-9
        total = [a + b for a, b in zip(total, got)]
    assert all(abs(t / 4000 - p) < 0.04 for t, p in zip(total, parts))


def test_documents_of_the_mix(spark):
    docs = spark.createDataFrame([(1, "a", "x " * 10), (2, "b", "y " * 10), (3, "b", None)], "doc_id long, source string, text string")
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copies"] and {r["doc_id"] for r in mixed.collect()} <= {1, 2, 3}
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0
