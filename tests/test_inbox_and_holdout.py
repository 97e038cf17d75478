"""Loading an inbox, rebuilding sales from damaged tables, and measuring recommendations. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from conftest import duck
from pyspark.sql import functions as F
from tillflow.plans import holdout
from tillflow.sources.receipts import read_receipt_lines

LINES = "SRC_POS bigint, CLI_ID bigint, TICKET_ID bigint, MOIS_VENTE int, FAMILLE string, LIBELLE string, PRIX_NET double"


def test_popular_hits_match_sql(spark, small_dir):
    training, held = holdout.hold_out_last_month(read_receipt_lines(spark, small_dir))
    cards, total, hits = duck(small_dir).execute(holdout.POPULAR_HITS_SQL).fetchone()
    assert (held.select("CLI_ID").distinct().count(), held.count()) == (cards, total)
    assert holdout.popular_hits(training, held) == hits


def test_nothing_to_hold_out(spark):
    lines = spark.createDataFrame([(1, 7, 1, 3, "F", "A", 1.0)], LINES)
    assert [tuple(r) for r in holdout.evaluate(lines).collect()] == [("learned", 0, 0, 0, None), ("popular", 0, 0, 0, None)]
