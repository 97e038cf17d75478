"""Cleaning and repair leave nothing to do for a second run; odd values get a defined result. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date

from tillflow import schema as S
from tillflow.plans import chain, checks, clean, repair

LINES = "SRC_POS bigint, CLI_ID bigint, TICKET_ID bigint, MOIS_VENTE int, FAMILLE string, LIBELLE string, PRIX_NET double"


def test_cleaning_settles_spellings_and_changes_nothing_the_second_time(spark):
    texts = [("Bain", "Crème "), ("BAIN ", "CRÈME"), ("BAIN", "crème"), ("bain", "CREME"), (" ", "CRÈME"), (None, "CREME")]
    lines = spark.createDataFrame([(i, 1, 1, 1, f, t, 1.0) for i, (f, t) in enumerate(texts)], LINES)
    result = clean.clean(lines)
    got = {r.SRC_POS: (r.FAMILLE, r.LIBELLE) for r in result.lines.collect()}
    # CRÈME is on two rows; an accent makes another name.
    assert got == {0: ("BAIN", "CRÈME"), 1: ("BAIN", "CRÈME"), 2: ("BAIN", "CRÈME"), 3: ("BAIN", "CREME")}
    assert {(r.SRC_POS, r.FAMILLE, r.reason) for r in result.rejected.collect()} == {(4, " ", "FAMILLE"), (5, None, "FAMILLE")}
    again = clean.clean(result.lines)
    assert again.rejected.count() == 0 and again.spellings.where("received != spelling").count() == 0


def test_prices_and_quantities_that_cannot_be_stored(spark):
    prices = [None, float("nan"), float("-inf"), 1e20, -1e20, 9.9e19, 1e-30, 2.0, 2.0]
    lines = spark.createDataFrame([(i, 1, 1, 1, "F", "A", p) for i, p in enumerate(prices)], LINES)
    assert {(r.SRC_POS, r.reason) for r in checks.unstorable_prices(lines).collect()} == {
        (1, "nan"), (2, "infinite"), (3, "too_large"), (4, "too_large")}
    assert [r.QUANTITY for r in checks.unstorable_quantities(lines, largest=1).collect()] == [2]


def test_a_silent_shop_is_missing_until_the_last_day_of_any_shop(spark):
    days = [(1, 1), (1, 2), (1, 2), (2, 2), (1, 5)]
    lines = spark.createDataFrame([(s, date(2027, 1, d)) for s, d in days], "SHOP_ID bigint, SOLD_ON date")
    assert sorted(tuple(r) for r in chain.silent_days(lines).collect()) == [
        (1, date(2027, 1, 3), date(2027, 1, 4), 2), (2, date(2027, 1, 3), date(2027, 1, 5), 3)]
    assert chain.silent_days(lines.where("SHOP_ID > 5")).count() == 0
