"""The corpus pipeline: every stage acts on what the one before it kept, and odd tables pass through."""

import os

import pyarrow as pa
import pytest

import corpus_pipeline
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillflow.llm.jobs import read
from tillflow.llm.mixing import mixed_documents
from tillflow.llm.simhash import drop_near_duplicates, simhash_groups
from tillflow.session import small_batches


def test_stages_keep_columns_and_do_their_part(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = read(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        kept[name] = docs
        assert 0.5 * before < docs.count() <= before
        assert docs.columns[: len(columns)] == columns
    assert exact_duplicates(kept["exact dedup"]).where("not kept").count() == 0
    assert simhash_groups(kept["near dedup"]).where("doc_id != component_id").count() == 0


@pytest.mark.parametrize("rows", [0, None])
def test_odd_tables(spark, rows, tmp_path):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    for name in ("documents", "labels", "benchmark"):
        table = read(spark, folder, name)
        (table if rows is None else table.limit(rows)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() > 0) == (rows is None)


def test_stages_take_any_other_columns(spark):
    clashing = ["copy_id", "Copy_Text", "stays", "bad_key", "taken_key", "n_copies", "copies"]
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, "ONE two three", "a"), (3, "some other words here", None)],
                                 "doc_id long, text string, source string").selectExpr("*", *(f"doc_id {c}" for c in clashing))
    bench = spark.createDataFrame([("q", "other words")], "item_id string, text string")
    for stage, left in [(drop_exact_duplicates, {2, 3}), (drop_near_duplicates, {1, 3}), (lambda d: drop_contaminated(d, bench), {1, 2})]:
        kept = stage(docs)
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == left
        assert all(r["stays"] == r["doc_id"] for r in kept.collect())
    mixed = mixed_documents(docs)
    assert sorted(mixed.columns) == sorted(docs.columns) and all(r["taken_key"] == r["doc_id"] for r in mixed.collect())


def test_python_functions_get_small_batches_of_texts(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    rows = spark.range(0, 5_000, 1, 1)
    with small_batches(spark):
        assert max(r.n for r in rows.mapInArrow(sizes, "n long").collect()) == 2_000
    assert max(r.n for r in rows.mapInArrow(sizes, "n long").collect()) == 5_000
