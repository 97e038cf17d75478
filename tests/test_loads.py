"""Loads into the commit-log warehouse: checks before writes, batch limits, restarts, merges, export."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from compare import same_rows
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.rules import accepted
from tillflow.plans import load, normalise
from tillflow.plans.normalise import StrictBuild, fact_transaction
from tillflow.sources.receipts import read_receipt_lines, read_stored_warehouse


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return read_receipt_lines(spark, small_dir)


def summary(wh):
    return sorted(tuple(r) for r in load.table_summary(wh).collect())


def test_merge_reuses_stored_ids_and_keeps_stored_rows(spark, small_dir, lines):
    stored = read_stored_warehouse(spark, small_dir)
    wh = load.stored_warehouse(spark, small_dir, "m")
    out = {r.table_name: r for r in load.merge_into(wh, lines).collect()}
    for t in S.REPORT_ORDER:
        top = stored[t].agg(F.max("id")).first()[0]
        assert out[t].max_id == top + out[t].inserted
        assert wh.read(t).count() == stored[t].count() + out[t].inserted
        kept = wh.read(t).where(F.col("id") <= top)
        ok, why = same_rows(kept.collect(), stored[t].collect())
        assert ok, why
    # A second merge of the same extract finds every family, product, card and receipt stored.
    again = {r.table_name: r for r in load.merge_into(wh, lines).collect()}
    for t in ("famille", "libelle", "client", "ticket"):
        assert again[t].inserted == 0
    assert again["transaction"].inserted == out["transaction"].inserted


def test_merged_lines_are_moved_without_their_names(spark, small_dir, lines, monkeypatch):
    plans, number = {}, load.dense_ids
    monkeypatch.setattr(load, "dense_ids", lambda df, order, **how: plans.update(
        {order[0]: df._jdf.queryExecution().executedPlan().toString()}) or number(df, order, **how))
    load.merge_into(load.stored_warehouse(spark, small_dir, "moved"), lines)
    assert "quantity" in plans["ticket_id"].lower() and S.LIBELLE not in plans["ticket_id"]


def test_merged_families_come_from_the_list_of_products(spark, small_dir, lines, monkeypatch):
    read, look_up = [], load.rows_with_keys
    monkeypatch.setattr(load, "rows_with_keys", lambda stored, keys, on: read.append((on, keys.inputFiles())) or look_up(stored, keys, on))
    load.merge_into(load.stored_warehouse(spark, small_dir, "families"), lines)
    names = [f for on, files in read for f in files if on == ["name"]]
    assert names and not any("receipt_lines" in f for f in names)


def test_stored_builds_take_families_from_the_list_of_products(spark, lines, monkeypatch):
    read, number = [], normalise.first_seen_ids
    monkeypatch.setattr(normalise, "first_seen_ids", lambda src, key, pos: read.append(src.inputFiles()) or number(src, key, pos))
    stored, plain = (StrictBuild(lines.where(accepted()), store=store).families for store in (True, False))
    assert not any("receipt_lines" in f for f in read[0]) and same_rows(stored.collect(), plain.collect())[0]


def test_prices_are_stored_without_float_noise(spark):
    facts = spark.createDataFrame([(5.99,), (-0.1,)], "price double")
    assert [str(r.price) for r in load.stored_transactions(facts).collect()] == ["5.990000000000000000", "-0.100000000000000000"]


def test_an_old_duplicate_id_does_not_block_a_load_but_a_clash_does(spark):
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id bigint, client_number string")
    none = {t: spark.createDataFrame([], S.STORED_TABLES[t]) for t in S.REPORT_ORDER}
    broken = lambda new, old: load.broken_rules({**none, "client": new}, {**none, "client": old})
    assert broken(rows(5, 6), rows(1, 1, 9)) == [] and broken(rows(4, 9), rows(5, 5)) == []
    assert broken(rows(5, 6), rows(1, 6, 6)) == broken(rows(5, 5), rows(1)) == [("primary_key", "client", "id", 1)]


def test_required_columns_are_checked_only_where_files_have_nulls(spark, tmp_path):
    # Made-up lines without an id, a price or both.
    rows = spark.createDataFrame([(1, 1, 1, 2, None), (None, 1, 1, 1, None), (None, 1, 1, 1, 1), (3, 1, 1, 1, 1)],
                                 "id bigint, libelle_id bigint, ticket_id bigint, quantity int, price int")
    load.stored_types({"transaction": rows})["transaction"].write.parquet(f"{tmp_path}/lines")
    none = {t: spark.createDataFrame([], S.STORED_TABLES[t]) for t in S.LOAD_ORDER}
    found = load.load_violations({**none, "transaction": spark.read.parquet(f"{tmp_path}/lines")})
    assert "PushedFilters: [Or(Or(" in found._jdf.queryExecution().executedPlan().toString()
    assert {r.column_name: r.violations for r in found.where("check = 'not_null' AND table_name = 'transaction'").collect()} == {
        "id": 2, "libelle_id": 0, "ticket_id": 0, "quantity": 0, "price": 2}
