"""Benchmark passages: compared with looking at every word position of every document."""

import random
import re

import pytest

from tillflow.llm.decontamination import drop_contaminated, find_benchmark_passages, positional_index
from tillflow.llm.exact_dedup import LOWER, UPPER

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(str.maketrans(UPPER, LOWER)))


def by_hand(text, items, window):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for i in range(max(1, len(item) - window + 1) if item else 0):
            phrase = item[i: i + window]
            for at in range(len(doc) - len(phrase) + 1):
                if doc[at: at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found.add(name)
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("segment_words,block_bytes", [(1, 2_000_000), (300, 2_000_000), (1_000_000, 10)])
def test_against_every_position(spark, segment_words, block_bytes):
    random.seed(1)
    some = lambda n: " ".join(random.choice(["a", "B", "é", "C.", "-d,"]) for _ in range(n))
    items = [("i10", some(9)), ("i9", some(5)), ("short", "b É"), ("none", "..."), ("null", None), ("i1", "a a a a a a")]
    rows = [(i, some(random.randrange(60))) for i in range(80)] + [(90, None), (91, "?"), (92, "x " * 50_000 + items[0][1]), (93, "b"), (94, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 terms", "2 items")
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_passages(positional_index(docs, segment_words=segment_words), bench, window=5, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == {i: by_hand(t, items, 5) for i, t in rows}
    assert len(found) == len(rows) and any(r["n_hit"] for r in found)


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red small fox"), (2, "fox a b c d e f red small"), (3, "small"), (4, "red fox")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "small red fox")], "item_id string, text string")
    found = {r["doc_id"]: (r["n_hit"], r["near_items"]) for r in find_benchmark_passages(positional_index(docs), bench, span=3).collect()}
    assert found == {1: (0, ["q"]), 2: (0, []), 3: (0, []), 4: (0, [])}


def test_contaminated_documents_go(spark):
    passage = " ".join(f"q{i}" for i in range(13))
    rows = [(1, passage), (2, f"{passage} {'own ' * 247}"), (3, f"{passage} {'own ' * 248}"), (4, None), (None, passage), (None, "fine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {(r["doc_id"], r["text"]) for r in kept.collect()} == {rows[2], rows[3], (None, "fine")}
    assert drop_contaminated(docs, bench.limit(0)).count() == 6 and drop_contaminated(docs.limit(0), bench).count() == 0


def test_a_word_hit_by_items_of_two_blocks_counts_once(spark):
    passage = [f"q{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(["own", *passage]))], "doc_id long, text string")
    bench = spark.createDataFrame([(str(i), " ".join(passage[i:i + 13])) for i in range(8)], "item_id string, text string")
    found = find_benchmark_passages(positional_index(docs), bench, block_bytes=40).first()
    assert (found["n_words"], found["n_hit"], found["items"]) == (21, 20, [str(i) for i in range(8)])


def test_readers_of_the_index_hold_few_segments_at_once(spark):
    docs = spark.range(40).coalesce(1).selectExpr("id doc_id", "'one two' text")
    index = positional_index(docs, segment_words=1).select("segment")

    def sizes(batches):
        for batch in batches:
            yield type(batch).from_pydict({"n": [batch.num_rows]})

    held = [r["n"] for r in index.mapInArrow(sizes, "n long").collect()]
    assert sum(held) == 40 and max(held) <= 8
