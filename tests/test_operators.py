"""Dense numbering, key lookups and integrity operators on small frames built here, odd rows included."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillflow import session
from tillflow.operators.integrity import duplicate_ids, null_counts, orphans, too_long
from tillflow.operators.keys import Ranges, dense_ids, lookup_key, nested_ids, ordered_ids, rows_with_keys, stored_nested_ids
from tillflow.plans.load import id_spread
from tillflow.plans.normalise import _pair_products, fact_transaction, fact_transaction_compat


def test_dense_ids_number_rows_in_order_without_gaps(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(-10_000, 10_000), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(5)
    got = dense_ids(df, ["k"], start=1).select("id", "k").collect()
    assert sorted(r.id for r in got) == list(range(1, 3001))
    assert [r.k for r in sorted(got, key=lambda r: r.id)] == sorted(keys)


def test_dense_ids_start_and_ties(spark):
    # Equal order keys still get distinct ids; null sorts first.
    df = spark.createDataFrame([(1,), (1,), (None,), (3,), (1,)], "k bigint")
    got = sorted((r.id, r.k) for r in dense_ids(df, ["k"], start=101).collect())
    assert [i for i, _ in got] == [101, 102, 103, 104, 105]
    assert got[0][1] is None and got[-1][1] == 3


def test_dense_ids_empty_frame(spark):
    df = spark.createDataFrame([], "k bigint")
    assert dense_ids(df, ["k"]).count() == 0


def test_dense_ids_same_ids_on_every_action(spark):
    df = spark.range(0, 2000).withColumn("k", (F.col("id") * 7919) % 2003).drop("id").repartition(7)
    numbered = dense_ids(df, ["k"])
    first = sorted(tuple(r) for r in numbered.collect())
    second = sorted(tuple(r) for r in numbered.collect())
    assert first == second


def test_lookup_key_keeps_case_distinct_names_apart(spark):
    facts = spark.createDataFrame([(10, 1), (11, 2)], "TICKET_ID bigint, q int")
    dim = spark.createDataFrame([(10, 5), (11, 6)], "TICKET_ID bigint, id bigint")
    out = lookup_key(facts, dim, ["TICKET_ID"], "ticket_id", keep_natural=False)
    assert sorted(tuple(r) for r in out.select("q", "ticket_id").collect()) == [(1, 5), (2, 6)]


def test_duplicate_ids_and_orphans(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    child = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "id bigint, parent_id bigint")
    dups = duplicate_ids({"p": parent}).collect()
    assert [(r.table_name, r.id, r.occurrences) for r in dups] == [("p", 2, 2)]
    lost = orphans({"p": parent, "c": child}, [("c", "parent_id", "p")]).collect()
    assert [(r.child_table, r.child_id, r.missing_key) for r in lost] == [("c", 2, 9)]


def test_null_counts_and_lengths(spark):
    # Long text counted in code points: 256 accented letters are over the limit, 255 are not.
    df = spark.createDataFrame(
        [(1, None, "É" * 256), (2, "a", "É" * 255), (3, None, None)], "pos bigint, a string, b string")
    counts = {r.column_name: (r.null_count, r.allowed) for r in null_counts(df, "t", ["a", "b"], {"b"}).collect()}
    assert counts == {"a": (2, False), "b": (1, True)}
    long = too_long(df, "pos", ["a", "b"]).collect()
    assert [(r.pos, r.column_name, r.length) for r in long] == [(1, "b", 256)]


@pytest.mark.parametrize("ranges", [1, 2, 8, 50])
def test_ids_without_a_copy_follow_the_order(spark, ranges):
    rnd = random.Random(ranges)
    # Half of all rows share one number; the made-up texts hold nulls, the empty text and text that only bytes order.
    rows = {(7 if rnd.random() < 0.5 else rnd.choice([None, *range(-40, 40)]), rnd.choice([None, "", "é", "z", "Z", "\x00"]), rnd.randrange(60)) for _ in range(2000)}
    df = spark.createDataFrame(list(rows), "k bigint, t string, n int").repartition(6)
    want = sorted(rows, key=lambda r: tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in r))
    numbered = ordered_ids(df, ["k", "t", "n"], start=5, ranges=ranges)
    for _ in range(2):
        assert [(r.k, r.t, r.n) for r in sorted(numbered.collect(), key=lambda r: r.id)] == want
    assert sorted(r.id for r in numbered.collect()) == list(range(5, 5 + len(rows)))
    cut = Ranges(df, ["k", "t", "n"], ranges)
    assert df.select(cut.index().alias("r")).groupBy("r").count().agg(F.max("count")).first()[0] <= 2.5 * len(rows) / ranges + 30
    assert ordered_ids(df.limit(0), ["k"]).count() == 0


def test_groups_and_rows_numbered_at_once(spark):
    rows = [(k, n) for k in (None, *range(30)) for n in range(0 if k is None else k % 4 + 1)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k int, n int").repartition(5)
    want = sorted(rows, key=lambda r: (r[0] is not None, r))
    groups = list(dict.fromkeys(k for k, _ in want))
    got = sorted((r.id, r.g, r.k, r.n) for r in nested_ids(df, ["k"], ["n"], "g").collect())
    assert got == [(i + 1, groups.index(k) + 1, k, n) for i, (k, n) in enumerate(want)]
    assert nested_ids(df.limit(0), ["k"], ["n"], "g").count() == 0


def test_equal_rows_are_counted_while_they_are_numbered(spark):
    df = spark.createDataFrame([(k % 7, n % 3) for k in range(40) for n in range(5)], "k int, n int").repartition(5)
    want = sorted(df.groupBy("k", "n").count().collect())
    got = sorted((r.id, r.g, r.k, r.n, r.c) for r in nested_ids(df, ["k"], ["n"], "g", count_col="c").collect())
    assert got == [(i + 1, r[0] + 1, *r) for i, r in enumerate(want)]
    cut = Ranges(df, ["k", "n"], 6)
    assert len(cut.cuts) > 3 and cut.mark(df, "r").where(F.col("r") != cut.index()).count() == 0


def test_stored_rows_are_moved_once_and_numbered_like_others(spark):
    nan = float("nan")
    rows = [(k if k % 7 else None, n) for k in range(60) for n in (1.5, nan, None, 1.5, 2.0)] * 3
    df = spark.createDataFrame(rows, "k int, n double").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        stored = stored_nested_ids(df, ["k"], ["n"], "g", "c", "first")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    order = ["id", "g", "k", "n", "c"]
    assert str(stored.select(order).orderBy("id").collect()) == str(nested_ids(df, ["k"], ["n"], "g", count_col="c").select(order).orderBy("id").collect())
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
    assert stored_nested_ids(df.limit(0), ["k"], ["n"], "g", "c", "first").count() == 0
    firsts = stored.groupBy("g").agg(F.min("id").alias("id"))
    assert sorted(stored.where("first").select("g", "id").collect()) == sorted(firsts.collect())


def test_facts_move_the_lines_once(spark, small_dir):
    plan = fact_transaction(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1


def test_lines_of_the_original_build_keep_their_number_of_parts(spark, small_dir):
    plan = fact_transaction_compat(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1 and "REPARTITION_BY_COL" not in plan


def test_receipts_pair_with_their_products_across_batches():
    # Receipt 7 has two lines and receipt 8 three; their labels stand for one or two products.
    lines = pa.table({"nth": [1, 2, 1, 2, 3], "start": [10, 10, 13, 13, 13], "receipt": [7, 7, 8, 8, 8],
                      "products": [[5, 2], [4], [1], [3, 1], [2]], "quantity": [1, 1, 2, 1, 1], "price": [9.0, 8.0, 7.0, 6.0, 5.0]})
    want = [(11, 2, 7), (12, 4, 7), (13, 5, 7), (14, 1, 8), (15, 1, 8), (16, 2, 8), (17, 3, 8)]
    for size in range(1, 6):
        got = pa.Table.from_batches(_pair_products(iter(lines.to_batches(max_chunksize=size)))).to_pylist()
        assert [(r["id"], r["libelle_id"], r["ticket_id"]) for r in got] == want
        assert [r["price"] for r in got[3:5]] == [6.0, 7.0]


def test_repeated_and_missing_ids_are_found(spark):
    ids = spark.range(-70, 900)
    assert id_spread(ids) == (False, -70, 899)
    assert id_spread(ids.unionByName(spark.range(64, 65)))[0]
    assert id_spread(ids.unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS id")))[0]
    assert id_spread(ids.limit(0)) == (False, None, None)


def test_facts_are_numbered_without_a_stored_copy(spark, small_dir):
    plan = fact_transaction(spark, small_dir)._jdf.queryExecution().toString()
    assert "receipt_lines.parquet" in plan and "tillflow-ids" not in plan


def test_looking_up_a_batch_leaves_stored_rows_in_place(spark, tmp_path, monkeypatch):
    spark.range(5000).selectExpr("id", "id % 700 k").write.parquet(f"{tmp_path}/stored")
    stored, keys = spark.read.parquet(f"{tmp_path}/stored"), spark.createDataFrame([(3,), (3,), (None,), (9999,)], "k bigint")
    found = rows_with_keys(stored, keys, ["k"])
    scan_side = found._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in scan_side and "Exchange" not in scan_side
    monkeypatch.setattr("tillflow.operators.keys.BROADCAST_KEYS", 1)
    many = rows_with_keys(stored, keys, ["k"])
    assert {r.id for r in found.collect()} == {r.id for r in many.collect()} == set(range(3, 5000, 700))


def test_dense_ids_store_few_rows_in_one_file(spark):
    assert len(dense_ids(spark.range(100).withColumnRenamed("id", "k"), ["k"]).inputFiles()) == 1


def test_large_tables_are_stored_in_small_parts(spark, monkeypatch):
    rows, before = spark.range(1_000_000).withColumns({"k": F.hash("id"), "v": F.xxhash64("id")}), spark.conf.get(session.PART_SIZE_CONF)
    assert len(session.materialize(rows.repartitionByRange("k")).inputFiles()) < 8
    monkeypatch.setattr(session, "PART_SIZE", "1m")
    assert len(session.materialize(rows.repartitionByRange("k")).inputFiles()) == 8
    assert spark.conf.get(session.PART_SIZE_CONF) == before
