"""Benchmark passages in training text, found in a distributed positional inverted index.

The index holds the positions of every term of every document, as segments of some hundred thousand words. A segment
numbers its words through all its documents, with a gap between two documents, so one sorted array of
positions per term is enough and no match can run from one document into the next. A phrase is found by
shifting the position lists of its terms by their offsets and intersecting them, the rarest term first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.names import free_names
from tillflow.operators.keys import row_key
from tillflow.session import large_row_session, materialize

#: Byte map that lower-cases A-Z, keeps digits, letters and all of UTF-8 beyond ASCII, and blanks the rest.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
INDEX_SCHEMA = ("doc_ids array<long>, starts array<long>, lengths array<long>, terms array<binary>, "
                "ends array<long>, positions binary, segment string")
#: What a block of benchmark items hits in a segment: a bit per position, and item ids per document.
HITS_SCHEMA = ("segment string, doc_ids array<long>, starts array<long>, lengths array<long>, hits binary, "
               "items array<array<string>>, near_items array<array<string>>")
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, in lower case."""
    return (text or b"").translate(WORD_BYTES).split()


def _segment(ids: list, texts: list[list[bytes]], name: str) -> pa.RecordBatch:
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(codes))
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
    cells = [ids, starts, lengths, coded.dictionary, ends, positions[order].astype("<i4").tobytes(), name]
    types = [pa.list_(pa.int64())] * 3 + [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary(), pa.string()]
    names = ["doc_ids", "starts", "lengths", "terms", "ends", "positions", "segment"]
    return pa.RecordBatch.from_arrays([pa.array([c.to_pylist() if isinstance(c, pa.Array) else c], t) for c, t in zip(cells, types)], names=names)


def _index(segment_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, part, number = [], [], 0, TaskContext.get().partitionId(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
                if held >= segment_words:
                    yield _segment(ids, texts, f"{part}-{number}")
                    ids, texts, held, number = [], [], 0, number + 1
        if ids:
            yield _segment(ids, texts, f"{part}-{number}")

    return run


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     segment_words: int = 300_000) -> DataFrame:
    """Index all words of all documents and store the segments in the shared checkpoint folder.

    A document without words is indexed too, with length zero. Rows with null or repeated ids stay apart.
    A segment is one large row, so whatever reads the index receives a few segments at once.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return materialize(texts.mapInArrow(_index(segment_words), INDEX_SCHEMA), "positional-index", large_row_session(docs.sparkSession))


class Segment:
    """Position lists of one index segment, for the words of a benchmark."""

    def __init__(self, row: pa.RecordBatch, vocabulary: pa.Array):
        self.doc_ids, starts, lengths, terms, ends = (row.column(c)[0].values for c in range(5))
        self.name, self.starts, self.lengths = row.column(6)[0].as_py(), starts.to_numpy(), lengths.to_numpy()
        positions, ends = np.frombuffer(row.column(5)[0].as_buffer(), "<i4"), np.append(ends.to_numpy(), 0)
        slots = pc.fill_null(pc.index_in(vocabulary, value_set=terms), -1).to_numpy()
        self.places = [positions[ends[i - 1]: ends[i]] if i >= 0 else positions[:0] for i in slots]
        self.sizes = np.array([len(x) for x in self.places], np.int64)

    def rarest_first(self, phrases: np.ndarray) -> Iterator[tuple[int, list[tuple[int, np.ndarray]]]]:
        """Offset and positions of each word of a phrase, shortest list first, for phrases whose words all occur."""
        sizes = self.sizes[phrases]
        for k in np.flatnonzero(sizes.min(axis=1) > 0).tolist():
            yield k, [(i, self.places[phrases[k, i]]) for i in np.argsort(sizes[k], kind="stable").tolist()]

    def near(self, lists: list[tuple[int, np.ndarray]], span: int) -> np.ndarray:
        """Positions of a phrase's rarest word that have every other word of it within ``span`` words either way."""
        found = lists[0][1].astype(np.int64)
        doc = self.documents(found)
        low = np.maximum(found - span, self.starts[doc])
        high = np.minimum(found + span, self.starts[doc] + self.lengths[doc] - 1)
        for _, places in lists[1:]:
            if not len(found):
                break
            keep = np.searchsorted(places, low) < np.searchsorted(places, high, side="right")
            found, low, high = found[keep], low[keep], high[keep]
        return found

    def documents(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


def phrase_starts(lists: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Where the words of a phrase follow each other exactly."""
    offset, places = lists[0]
    found = places.astype(np.int64) - offset
    for offset, places in lists[1:]:
        if not len(found):
            break
        at = np.searchsorted(places, found + offset)
        found = found[places[np.minimum(at, len(places) - 1)] == found + offset]
    return found


def _search(items: list[tuple[str, list[bytes]]], window: int, span: int):
    """Task that looks up every window of every item in each segment and returns what they hit there."""
    words = {w: i for i, w in enumerate(dict.fromkeys(w for _, item in items for w in item))}
    windows: dict[tuple[int, ...], set[int]] = {}
    for k, (_, item) in enumerate(items):
        codes = [words[w] for w in item]
        for i in range(max(1, len(codes) - window + 1)):
            windows.setdefault(tuple(codes[i: i + window]), set()).add(k)
    # Windows of the same length, as one array of word numbers, and the items that own them.
    sizes = sorted({len(w) for w in windows})
    groups = [(np.array([w for w in windows if len(w) == n]), [o for w, o in windows.items() if len(w) == n]) for n in sizes]

    def search(segment: Segment) -> pa.RecordBatch:
        exact, close = defaultdict(set), defaultdict(set)
        cover = np.zeros(int((segment.lengths + 1).sum()) + 2, np.int32)
        for phrases, owners in groups:
            for k, lists in segment.rarest_first(phrases):
                found = phrase_starts(lists)
                np.add.at(cover, found, 1)
                np.add.at(cover, found + phrases.shape[1], -1)
                for d in segment.documents(found).tolist():
                    exact[d] |= owners[k]
                for d in segment.documents(segment.near(lists, span)).tolist() if span else ():
                    close[d] |= owners[k]
        names = lambda sets: [sorted({items[k][0] for k in sets.get(d, ())}) for d in range(len(segment.starts))]
        row = {"segment": segment.name, "doc_ids": segment.doc_ids, "starts": segment.starts, "lengths": segment.lengths,
               "hits": np.packbits(np.cumsum(cover) > 0).tobytes(), "items": names(exact), "near_items": names(close)}
        types = [pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary(), *[pa.list_(pa.list_(pa.string()))] * 2]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(list(words), pa.binary())
        for batch in batches:
            for i in range(batch.num_rows):
                yield search(Segment(batch.slice(i, 1), vocabulary))

    return run


def count_hits(rows: list[dict]) -> pa.RecordBatch:
    """The documents of one segment, from what each block of the benchmark hits there. A word that several blocks hit counts once."""
    first = rows[0]
    hits = np.bitwise_or.reduce([np.frombuffer(r["hits"], np.uint8) for r in rows])
    before = np.concatenate([[0], np.cumsum(np.unpackbits(hits), dtype=np.int64)])
    starts, lengths = np.array(first["starts"], np.int64), np.array(first["lengths"], np.int64)
    merged = lambda name: [sorted({i for r in some for i in r}) for some in zip(*(r[name] for r in rows))]
    found = [first["doc_ids"], lengths, before[starts + lengths] - before[starts], merged("items"), merged("near_items")]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, FOUND)], schema=FOUND)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count segment by segment; the rows of a segment follow each other."""
    rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    for _, same in groupby(rows, key=itemgetter("segment")):
        yield count_hits(list(same))


def find_benchmark_passages(index: DataFrame, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                            window: int = 13, span: int = 0, block_bytes: int = 2_000_000) -> DataFrame:
    """Find every run of ``window`` consecutive benchmark words in an index of training documents.

    Returns one row per indexed document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``items`` (ids, as text, of the items with an occurrence) and ``near_items``. The last lists items of which
    all words of a window lie within ``span`` words of its rarest word, in any order; it is empty if
    ``span`` is 0. An item shorter than a window is one window; one without words or with a null text matches
    nothing; a null item id is reported as ``null``. A benchmark of any size is searched in blocks of about ``block_bytes``, one
    after the other, so that neither the driver nor a task holds more than a block.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    blocks = (items.select(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        block = [(str(i) if i is not None else "null", w) for i, t in rows if (w := words_of(t and bytes(t)))]
        hits = index.mapInArrow(_search(block, window, span), HITS_SCHEMA)
        found.append(hits if blocks == 1 else materialize(hits, "benchmark-hits"))
    hits = found[0] if blocks == 1 else reduce(DataFrame.unionByName, found).repartition("segment").sortWithinPartitions("segment")
    counted = hits.mapInArrow(_count, "doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>")
    return materialize(counted, "benchmark-passages", benchmark.sparkSession)


def contaminated():
    """Whether a document of ``find_benchmark_passages`` is contaminated: a twentieth of its words or more are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth is benchmark text; columns unchanged.

    A null text has no words and stays. Rows that repeat both id and text stay or go together; null ids are told apart by text.
    """
    key, (bad_key,) = row_key("doc_id", "text"), free_names(docs, "bad_key")
    found = find_benchmark_passages(positional_index(docs.select(key.alias("doc_id"), "text")), benchmark)
    bad = materialize(found.where(contaminated()).select(F.col("doc_id").alias(bad_key)).distinct(), "contaminated")
    return docs.join(bad, key == F.col(bad_key), "left_anti")
