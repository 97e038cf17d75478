"""The main text of web pages: markup rules, and differences between pages that are neighbours by URL.

What a page shares with the page whose URL path is nearest on the same host is the site's template. The lines
of both are aligned by their longest common subsequence, and shared lines are deleted, whether or not the page
marks its article. Markup decides where it speaks for itself: navigation, adverts, forms and the like never
count as text, and a line inside an ``<article>`` or ``<main>`` stays even if a neighbour quotes it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.keys import dense_ids
from tillflow.session import materialize

#: Elements whose content is never text.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "textarea", "title"}
#: Elements around the main text.
CHROME = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Elements that run on inside a line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that an opening tag of the same set closes.
IMPLIED = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Words in a class or id that mark adverts, readers' remarks and the like, even around an article.
ADVERT_NAMES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|sponsor\w*|promo\w*)(?=$|[\s_-])", re.I)
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:cookies?|consent|gdpr|notice|newsletter|subscribe|signup|popup|modal|share|sharing|social|related|recommended|"
    r"comments?|disqus|reply|replies|respond)(?=$|[\s_-])", re.I)
#: Words for parts of the layout. They also name what a container has, so an article inside may be the page's own.
LAYOUT_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|nav\w*|menu\w*|breadcrumbs?|pagination|footer|sidebar|widget\w*)(?=$|[\s_-])", re.I)
#: Names that say what a container has or lacks, or where it keeps it, not what it is.
STATE_NAMES = re.compile(r"(?<!\S)(?:(?:has|with|no|without|is|hide|show)[_-]\S+|\S+[_-](?:above|below|open|closed|enabled|disabled))(?!\S)", re.I)
UNSEEN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "menu", "menubar", "dialog", "alert", "form"}
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[(.*?)\]\]>|<[!?][^>]*>?"  # comments, marked sections, declarations
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"  # tags
    r"|</?[a-zA-Z][^>]*(?:>|$)|([^<]+|<)", re.S)  # broken tags, text
ATTRIBUTE = re.compile(r"([\w:-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
SPACE = re.compile(r"\s+")
SEEN = "key long, deleted array<int>"


@dataclass
class Line:
    """A block's text, and where it stands: ``body``, ``chrome`` or ``open`` (the markup does not say)."""

    text: str
    place: str


def _attributes(source: str) -> dict[str, str]:
    return {k.lower(): html.unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(source)}


def _names(found: dict[str, str]) -> str:
    return STATE_NAMES.sub(" ", f"{found.get('class', '')} {found.get('id', '')}")


def _unseen(found: dict[str, str]) -> bool:
    return "hidden" in found or found.get("aria-hidden") == "true" or bool(UNSEEN.search(found.get("style", "")))


def _place(name: str, attributes: str, around: str) -> str:
    """Where the content of an element stands. ``layout`` and ``boxed`` are a named part of the layout and an article in one."""
    found = _attributes(attributes) if attributes else {}
    if around == "chrome" and name != "main" or found and _unseen(found):
        return "chrome"
    if name == "main":
        return "body"
    if name in CHROME and not (name == "header" and around in ("body", "boxed")):
        return "chrome"
    role = found.get("role", "").lower()
    if found and name not in ("html", "body"):
        names = _names(found)
        if ADVERT_NAMES.search(names) or ASIDE_NAMES.search(names) or role in ASIDE_ROLES:
            return "chrome"
        if LAYOUT_NAMES.search(names) and name != "article":
            return "chrome" if around in ("body", "boxed") else "layout"
    if name == "article" or role in ("main", "article") or found.get("itemprop", "").lower() == "articlebody":
        return "boxed" if around in ("layout", "boxed") else "body"
    return around


def _settle(lines: list[Line]) -> list[Line]:
    """Take an article inside a part of the layout for the page's own where the page has no other."""
    boxed = "chrome" if any(x.place == "body" for x in lines) else "body"
    return [Line(x.text, {"layout": "chrome", "boxed": boxed}.get(x.place, x.place)) for x in lines]


def lines_of(page: str) -> list[Line]:
    """The text of each block of a page in order, character references decoded and white space made one space."""
    lines: list[Line] = []
    stack: list[tuple[str, str]] = []
    words: list[str] = []
    place, at = "open", 0
    muted, depth = "", 0  # an inline advert or hidden element, and how many of its name are open

    def end_line() -> None:
        if words and (text := SPACE.sub(" ", html.unescape("".join(words))).strip()):
            lines.append(Line(text, place))
        words.clear()

    while at < len(page):
        token = TOKEN.match(page, at)
        at = token.end()
        cdata, closing, name, attributes, text = token.groups()
        if text is not None or cdata is not None:
            if not muted:
                words.append(text or cdata or "")
            continue
        if name is None:
            continue
        name = name.lower()
        if name in SILENT and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            words.append(" ")
        if name in INLINE or name == "br":
            if muted == name:
                depth += -1 if closing else 1
                muted = muted if depth else ""
            elif not muted and attributes and not closing and name not in VOID:
                found = _attributes(attributes)
                if _unseen(found) or ADVERT_NAMES.search(_names(found)):
                    muted, depth = name, 1
            continue
        muted = ""
        end_line()
        if name in VOID:
            continue
        if closing:
            if any(name == n for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
        else:
            while stack and stack[-1][0] in IMPLIED.get(name, ()):
                stack.pop()
            inside = _place(name, attributes, stack[-1][1] if stack else "open")
            if inside != (stack[-1][1] if stack else "open"):
                end_line()
            stack.append((name, inside))
        after = stack[-1][1] if stack else "open"
        if after != place:
            end_line()
            place = after
    end_line()
    return _settle(lines)


def shared_lines(ours: list[int], theirs: list[int]) -> list[int]:
    """Positions in ``ours`` of a longest common subsequence with ``theirs``.

    Follows the furthest reach of each number of differences, so near-equal pages cost little and memory
    grows with the differences, not with the product of the lengths.
    """
    common = set(ours) & set(theirs)
    places = [i for i, x in enumerate(ours) if x in common]
    ours, theirs = [ours[i] for i in places], [x for x in theirs if x in common]
    n, m = len(ours), len(theirs)
    reach: dict[int, tuple[int, tuple | None]] = {1: (0, None)}  # by diagonal: how far, and the runs of equal lines on the way
    for changes in range(n + m + 1):
        for k in range(-changes, changes + 1, 2):
            down = k == -changes or k != changes and reach[k - 1][0] < reach[k + 1][0]
            x, runs = reach[k + 1] if down else (reach[k - 1][0] + 1, reach[k - 1][1])
            start = x
            while x < n and x - k < m and ours[x] == theirs[x - k]:
                x += 1
            if x > start:
                runs = (start, x, runs)
            reach[k] = x, runs
            if x >= n and x - k >= m:
                found = []
                while runs:
                    found.append(range(runs[0], runs[1]))
                    runs = runs[2]
                return [places[i] for run in reversed(found) for i in run]
    return []


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _compare(most_shared: float):
    """Task over a run of pages in URL order: which lines outside marked bodies each shares with its nearest neighbour."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        rows = block.sort_values("place").to_dict("records")
        out = []
        for i, row in enumerate(rows):
            if not row["own"] or not any(row["unmarked"]):
                continue
            near = [r for r in (rows[i - 1] if i else None, rows[i + 1] if i + 1 < len(rows) else None)
                    if r and r["host"] == row["host"] and abs(r["place"] - row["place"]) == 1]
            near.sort(key=lambda r: -_common(r["path"], row["path"]))
            shared = [{j for j in shared_lines(list(row["hashes"]), list(r["hashes"])) if row["unmarked"][j]} for r in near]
            if not shared:
                continue
            gone, unmarked = shared[0], sum(row["unmarked"])
            if len(shared) == 2 and len(gone) > most_shared * unmarked:
                gone = gone & shared[1]  # perhaps another version of this page
            if len(gone) < unmarked or row["has_body"]:
                out.append((row["key"], sorted(gone)))
        return pd.DataFrame(out, columns=["key", "deleted"])

    return run


def hash_line(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, unmarked, has_body = [], [], []
        for page in batch.column(3).to_pylist():
            lines = lines_of(page or "")
            outer = [x for x in lines if x.place != "body"]
            hashes.append([hash_line(x.text) for x in outer])
            unmarked.append([x.place == "open" for x in outer])
            has_body.append(len(outer) < len(lines))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(hashes, pa.list_(pa.int64())), pa.array(unmarked, pa.list_(pa.bool_())), pa.array(has_body, pa.bool_())],
            names=["key", "host", "path", "hashes", "unmarked", "has_body"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, deleted in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            lines = lines_of(page or "")
            outer = [i for i, x in enumerate(lines) if x.place != "body"]
            gone = {outer[j] for j in deleted or ()} | {i for i in outer if lines[i].place == "chrome"}
            if deleted is None and len(outer) < len(lines):
                gone |= set(outer)  # nothing to compare with, so only the marked article is sure
            texts.append("\n\n".join(x.text for i, x in enumerate(lines) if i not in gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              most_shared: float = 0.8, block_pages: int = 2_000) -> DataFrame:
    """Extract the main text of every page: ``page_id``, ``url`` and ``text``, blocks joined by an empty line.

    The text is every block that is neither marked as something else nor shared with the neighbour, and all of a marked
    article. On a page without a neighbour a marked article is the whole text. A neighbour that shares over ``most_shared``
    of the unmarked lines may be another version of the page, so only lines that the neighbour on the other side has too are
    deleted. A null page has an empty text; a null URL counts as an empty one. Equal pages of a host are one page for
    comparison, and each gets its text.
    """
    page = F.col(html_col).cast("string")
    address = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^(?:\w+:)?//([^/?#]*)", 1))
    path = F.regexp_extract(address, r"^(?:(?:\w+:)?//[^/?#]*)?([^?#]*)", 1)
    keyed = pages.select(F.xxhash64(host, F.coalesce(page, F.lit(""))).alias("key"), F.col(id_col).cast("long").alias("page_id"),
                         F.col(url_col).cast("string").alias("url"), host.alias("host"), path.alias("path"), page.alias("html"))
    outlines = materialize(keyed.select("key", "host", "path", "html").mapInArrow(
        _outline, "key long, host string, path string, hashes array<long>, unmarked array<boolean>, has_body boolean").groupBy("key").agg(
        F.min(F.struct("host", "path", "hashes", "unmarked", "has_body")).alias("page")).select("key", "page.*"), "outlines")
    ranked = dense_ids(outlines, [F.col("host"), F.col("path"), F.col("key")], "place")
    # Blocks of neighbours overlap by one page on each side.
    home = F.floor(F.col("place") / block_pages)
    blocks = F.array_distinct(F.array(home, F.floor((F.col("place") - 1) / block_pages), F.floor((F.col("place") + 1) / block_pages)))
    placed = ranked.select("*", F.explode(blocks).alias("block")).withColumn("own", F.col("block") == home)
    shared = materialize(placed.groupBy("block").applyInPandas(_compare(most_shared), SEEN), "shared-lines").withColumnRenamed("key", "of")
    return keyed.join(shared, F.col("key") == F.col("of"), "left").select("page_id", "url", "html", "deleted").mapInArrow(
        _extract, "page_id long, url string, text string")
