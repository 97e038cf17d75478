"""Reading the extract: declared schema, failing early on missing or unreadable columns."""

from __future__ import annotations

import math

import pytest
from tillflow.sources.receipts import SchemaMismatch, conform_receipts


def _frame(spark, drop=(), retype=None):
    cols = {
        "SRC_POS": "bigint", "CLI_ID": "bigint", "TICKET_ID": "bigint", "MOIS_VENTE": "int",
        "FAMILLE": "string", "LIBELLE": "string", "PRIX_NET": "double", "EXTRACTED_AT": "timestamp",
    }
    cols.update(retype or {})
    keep = {c: t for c, t in cols.items() if c not in drop}
    row = {"SRC_POS": 1, "CLI_ID": 5, "TICKET_ID": 7, "MOIS_VENTE": 3, "FAMILLE": "SOIN ", "LIBELLE": "LAIT D'AMANDE  ",
           "PRIX_NET": float("nan"), "EXTRACTED_AT": None}
    if retype and "MOIS_VENTE" in retype:
        row["MOIS_VENTE"] = "march"
    schema = ", ".join(f"{c} {t}" for c, t in keep.items())
    return spark.createDataFrame([tuple(row[c] for c in keep)], schema)


def test_values_pass_unchanged(spark):
    out = conform_receipts(_frame(spark)).collect()[0]
    assert out.LIBELLE == "LAIT D'AMANDE  " and out.FAMILLE == "SOIN " and math.isnan(out.PRIX_NET)


def test_missing_required_column_is_named(spark):
    with pytest.raises(SchemaMismatch, match="PRIX_NET"):
        conform_receipts(_frame(spark, drop=("PRIX_NET",)))


def test_unreadable_column_is_named(spark):
    with pytest.raises(SchemaMismatch, match="MOIS_VENTE"):
        conform_receipts(_frame(spark, retype={"MOIS_VENTE": "string"}))


def test_optional_timestamp_may_be_absent(spark):
    out = conform_receipts(_frame(spark, drop=("EXTRACTED_AT",)))
    assert out.columns[-1] == "EXTRACTED_AT" and out.collect()[0].EXTRACTED_AT is None
