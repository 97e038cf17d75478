"""How filters of a corpus interact: what each removes, in every order, and which of it others remove as well.

Every filter is a stored table of the rows that fail it. Left-semi and left-anti joins with these tables part the
rows into classes that fail the same filters. The survivors, removals and redundancies of every prefix of
filters are then semi and anti joins of these few classes with the filters that each class fails.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

SPACES = "[\\x20\\x09-\\x0D]+"


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What the text filters look at, one row per document with a number ``row`` of its own; stored.

    A null text is empty, a null part is the empty string. The id is kept as ``doc_id`` and may be null or repeated.
    """
    text, part = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), part.alias("part"),
                        text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    return materialize(words.select(
        "row", "doc_id", "part", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_different"),
        F.char_length("text").alias("n_chars"), F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.col("text").rlike("[#$%&*|]").alias("has_signs"), F.unhex(F.sha2("text", 256)).alias("digest")), "measured")


def repeated_texts(measured: DataFrame) -> DataFrame:
    """Rows whose text a row with a smaller id has too. A null id is neither smaller nor larger than any."""
    # Written apart, so that adaptive execution can split the join where one text has very many copies.
    firsts = materialize(measured.groupBy(F.col("digest").alias("known")).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("last_id > first_id"), "first-copies")
    return measured.join(firsts, (F.col("digest") == F.col("known")) & (F.col("doc_id") > F.col("first_id")), "left_semi").select("row")


def text_filters(measured: DataFrame) -> dict[str, DataFrame]:
    """Failing rows of five filters: A under 50 words, B few different words, C many capitals, D signs of markup, E repeated text."""
    failing = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_different").cast("long") < 65 * F.col("n_words").cast("long"),
        "C": 100 * F.col("n_capitals").cast("long") > 5 * F.col("n_chars").cast("long"),
        "D": F.col("has_signs"),
    }
    found = {name: measured.where(fails).select("row") for name, fails in failing.items()} | {"E": repeated_texts(measured)}
    return {name: materialize(rows, f"fails-{name}") for name, rows in found.items()}


def failure_classes(rows: DataFrame, failing: dict[str, DataFrame], labelled: dict[str, DataFrame]) -> DataFrame:
    """Rows of each ``part`` that fail the same filters (``fails``, their letters): how many, and how many of each label."""
    rows = rows.select("row", "part", F.lit("").alias("fails"))
    for name, ids in failing.items():
        fail = rows.join(ids, "row", "left_semi").withColumn("fails", F.concat("fails", F.lit(name)))
        rows = materialize(fail.unionByName(rows.join(ids, "row", "left_anti")), "parted")
    counts = rows.groupBy("part", "fails").agg(F.count("*").alias("n"), *(F.lit(0).cast("long").alias(label) for label in labelled))
    for label, ids in labelled.items():
        counts = counts.unionByName(rows.join(ids, "row", "left_semi").groupBy("part", "fails").agg(
            F.lit(0).cast("long").alias("n"), *(F.count_if(F.lit(label == other)).alias(other) for other in labelled)))
    return materialize(counts.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", *labelled))), "classes")


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame], labelled: dict[str, DataFrame]) -> DataFrame:
    """What every filter does at every place of every order in which the filters can be applied.

    ``rows`` has a unique number ``row`` and a ``part`` without nulls; ``failing`` names each filter by one letter and
    lists the rows that fail it; ``labelled`` lists the rows of each label whose loss is counted.

    Returns one row per part, ``filter_order`` and ``step`` (from 1), zeros included: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing, but removed before), ``unique_fails`` (failing this filter only), ``<label>_lost`` and
    ``shapley``, the filter's removals summed over all orders. Row numbers that ``rows`` lacks are ignored; no rows
    give no result. Orders grow with the factorial of the filters, so this is for a handful of them.
    """
    spark, names = rows.sparkSession, "".join(sorted(failing))
    classes = failure_classes(rows, failing, labelled)
    # At most two to the power of the filters, times their number.
    fails = F.broadcast(materialize(classes.select("fails").distinct().select(
        F.col("fails").alias("failed"), F.explode(F.split("fails", "")).alias("filter")).where("filter != ''"), "class-failures"))
    places = [("".join(before), name) for name in names for k in range(len(names)) for before in combinations(names.replace(name, ""), k)]
    runs = classes.withColumn("place", F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(n).alias("name")) for b, n in places)))).select(
        "place.*", "part", "fails", "n", *labelled)

    earlier = (F.col("fails") == F.col("failed")) & F.contains("before", "filter")
    here = (F.col("fails") == F.col("failed")) & (F.col("name") == F.col("filter"))
    survivors = runs.join(fails, earlier, "left_anti")
    outcomes = {
        "kept": survivors.join(fails, here, "left_anti"),
        "removed": survivors.join(fails, here, "left_semi"),
        "redundant": runs.join(fails, earlier, "left_semi").join(fails, here, "left_semi"),
        None: runs,  # so that a place where nothing happens has its zeros
    }
    key, figures = ["part", "before", "name"], ["kept", "removed", "redundant", *(f"{label}_lost" for label in labelled)]
    count = lambda outcome, figure: F.col("n") if figure == outcome else F.col(figure.removesuffix("_lost")) if outcome == "removed" and figure.endswith("_lost") else F.lit(0)
    parts = [found.select(*key, *(count(outcome, f).cast("long").alias(f) for f in figures)) for outcome, found in outcomes.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    steps = materialize(union.groupBy(*key).agg(*(F.sum(f).alias(f) for f in figures)), "steps")

    orders_with = F.element_at(F.array(*(F.lit(factorial(k) * factorial(len(names) - 1 - k)) for k in range(len(names)))), F.length("before") + 1)
    overall = steps.groupBy("part", "name").agg(F.sum(F.when(F.length("before") == len(names) - 1, F.col("removed"))).alias("unique_fails"),
                                                F.sum(F.col("removed") * orders_with).alias("shapley"))
    orders = spark.createDataFrame(
        [("".join(order), i + 1, "".join(sorted(order[:i])), name) for order in permutations(names) for i, name in enumerate(order)],
        "filter_order string, step int, before string, name string")
    return steps.join(overall, ["part", "name"]).join(F.broadcast(orders), ["before", "name"]).select(
        "part", "filter_order", "step", *figures[:3], "unique_fails", *figures[3:], "shapley")
