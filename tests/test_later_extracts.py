"""Withdrawn extracts, late exports, recovered lines, erased cards and refunds. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.plans import late, returns

LINES = "SRC_POS bigint, CLI_ID bigint, TICKET_ID bigint, MOIS_VENTE int, FAMILLE string, LIBELLE string, PRIX_NET double"


def sales(wh):
    """What a warehouse says without its ids."""
    read = lambda table, **names: wh.read(table).select(*(F.col(c).alias(a) for a, c in names.items()))
    flat = read("transaction", t="ticket_id", l="libelle_id", price="price", n="quantity").join(
        read("ticket", t="id", c="client_id", no="ticket_number", month="month"), "t").join(read("client", c="id", card="client_number"), "c").join(
        read("libelle", l="id", f="family_id", label="name"), "l").join(read("famille", f="id", family="name"), "f")
    return sorted(tuple(r) for r in flat.select("card", "no", "month", "family", "label", "price", "n").collect())


def test_returns_match_a_walk_through_all_lines(spark):
    dice, start = random.Random(5), datetime(2027, 1, 1)
    old = [(i, dice.choice([1, 2]), 1, dice.choice([0, 1, 13]), "F", dice.choice("AB"), dice.choice([1.0, -1.0, 0.0])) for i in range(40)]
    new = [(100 + i, dice.choice([1, 2]), 1, 1, "F", dice.choice("AB"), dice.choice([1.0, -1.0, -2.0]), 5,
            start + timedelta(hours=8 * dice.randrange(12))) for i in range(120)]
    held, want = {}, set()
    for r in sorted(old, key=lambda r: (r[3], r[6] < 0, r[0])) + sorted(new, key=lambda r: (r[8], r[6] < 0, r[0])):
        item = r[1], r[5]
        if r[6] < 0 and not held.get(item) and len(r) > 7:
            want.add(r[0])
        held[item] = max(0, held.get(item, 0) + (-1 if r[6] < 0 else 1))
    later = spark.createDataFrame(new, f"{LINES}, SHOP_ID bigint, SOLD_AT timestamp")
    assert want and {r.SRC_POS for r in returns.unmatched_returns(spark.createDataFrame(old, LINES), later).collect()} == want


def test_only_items_with_returns_are_moved(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(returns, "materialize", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    later = spark.createDataFrame([(9, 1, 1, 1, "F", "A", -1.0, 5, datetime(2027, 1, 1))], f"{LINES}, SHOP_ID bigint, SOLD_AT timestamp")
    old = spark.createDataFrame([(1, 1, 1, 1, "F", "B", 1.0)], LINES)
    assert [r.SRC_POS for r in returns.unmatched_returns(old, later).collect()] == [9]
    # Operators are listed from the last to the first.
    assert 0 < plans[0].index("Exchange hashpartitioning") < plans[0].index("LeftSemi")
