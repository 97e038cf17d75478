"""Remove lines that a site repeats on many of its pages.

A line is boilerplate relative to its site: the share of the host's pages that contain it decides, so the
same sentence can be a footer on one host and ordinary text on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

#: What is cut from a page, what ends a line, and the character references worth decoding for comparison.
HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?(</\1\s*>|\z)|<head\b.*?</head\s*>|<!--.*?(-->|\z)"
BREAKS = r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul)\b[^>]*>"
TAGS = r"</?[a-zA-Z!][^>]*(>|\z)"
REFERENCES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&copy;", "©"), ("&middot;", "·"), ("&amp;", "&")]


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL, null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def visible_lines(page: Column) -> Column:
    """The text of an HTML page with one line per block; plain text keeps its own lines."""
    text = F.regexp_replace(F.regexp_replace(page, HIDDEN, " "), r"\s+", " ")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), TAGS, "")
    for reference, sign in REFERENCES:
        text = F.replace(text, F.lit(reference), F.lit(sign))
    return text


def drop_site_lines(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", text_col: str = "text",
                    most_share: float = 0.1, least_pages: int = 3) -> DataFrame:
    """Drop every line that over ``most_share`` of its host's pages contain, and at least ``least_pages`` of them.

    Returns one row per input row: ``page_id``, ``host``, ``text`` (the other lines in order), ``n_lines`` and
    ``n_dropped``. Lines are compared without surrounding white space; empty ones vanish and are not counted. A line
    repeated within a page counts once. A page without a host belongs to no site and keeps its lines; a null text has none.
    """
    split = F.filter(F.transform(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\R"), lambda x: F.trim(x)), lambda x: x != "")
    # Written once, since the lines are counted first and filtered later.
    rows = materialize(pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), split.alias("lines")), "page-lines")
    sited = rows.where("host is not null")
    found = sited.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
    common = found.groupBy("host", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= least_pages)
    totals = sited.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("n_pages"))
    # A host has at most (lines per page / most_share) such lines, whatever its size.
    template = materialize(common.join(totals, F.col("host") == F.col("of")).where(F.col("with_line") > most_share * F.col("n_pages"))
                           .groupBy("of").agg(F.collect_list("line").alias("template")), "site-lines")
    kept = F.when(F.col("template").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("template", F.xxhash64(x))))
    return rows.join(template, F.col("host") == F.col("of"), "left").select(
        "page_id", "host", "lines", kept.alias("kept")).select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
