"""A token store: documents as token ids in grammar-compressed shards that can be read at any position.

Documents are ordered by id and cut into shards of about a million ids. Each shard is compressed on its own by
Re-Pair: frequent pairs of neighbouring ids become a new symbol, and so on until no pair is frequent. A shard
keeps its rules and how many ids each rule stands for, so a passage in its middle is decoded without the rest.

The store is a Parquet table with one row per shard:

- ``part``, ``start``: the write task, and the ids that task wrote before this shard;
- ``doc_ids``, ``lengths``: the documents of the shard and their numbers of ids;
- ``terminals``: the symbols below this number are ids, the others are rules;
- ``rules``: left and right symbol of each rule; ``sizes``: the ids each rule stands for; ``symbols``: the
  compressed shard. All three are little-endian unsigned integers of 16 bits, or of 32 if ``terminals`` is over
  60,000; ``sizes`` always has 32.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = ("part int, start long, doc_ids array<long>, lengths array<long>, terminals int, "
          "rules binary, sizes binary, symbols binary")
TOKENS = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

# Byte classes for cutting texts into pieces; 0 is everything that a piece is not cut beside.
LETTER, DIGIT, SIGN, QUOTE, SPACE, BREAK = range(1, 7)
CLASSES = np.zeros(256, np.uint8)
CLASSES[33:127] = SIGN
CLASSES[list(b"0123456789")] = DIGIT
CLASSES[[c for c in range(128) if chr(c).isalpha()]] = LETTER
CLASSES[ord("'")], CLASSES[ord(" ")], CLASSES[9:14] = QUOTE, SPACE, BREAK
#: Whether a piece ends between two neighbouring bytes of these classes.
CUTS = np.zeros((7, 7), bool)
CUTS[LETTER, [DIGIT, SIGN, QUOTE]] = CUTS[DIGIT, [LETTER, SIGN, QUOTE]] = CUTS[SIGN, [LETTER, DIGIT]] = True
CUTS[LETTER:SPACE, SPACE:] = CUTS[BREAK, LETTER:SPACE] = True

#: One or more letters after at most one blank, as UTF-8 bytes.
WORD = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
#: How byte-level models spell each byte of such words: a visible character of Latin-1 as itself, the others as U+0100 and on.
SPELLING = np.arange(256, dtype="<u2")
HIDDEN = [c for c in range(256) if not (33 <= c <= 126 or 161 <= c <= 172 or c >= 174)]
SPELLING[HIDDEN] = 256 + np.arange(len(HIDDEN))
SPELLING[10] = 10  # set between words


def byte_strings(values: pa.BinaryArray) -> list[bytes]:
    """The values of an array without nulls; several times faster than ``to_pylist`` for short ones."""
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1].tolist()
    data = values.buffers()[2].to_pybytes() if len(values) else b""
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def piece_ends(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Ends of pieces that a byte-level tokenizer codes alike alone and inside their text.

    It never joins letters, digits and signs, and white space joins only what follows it, at most one blank.
    """
    kind = CLASSES[data]
    accents = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF, all letters but two
    accents = accents[(data[accents + 1] & 0x3F != 0x17) & (data[accents + 1] & 0x3F != 0x37)]
    kind[accents] = kind[accents + 1] = LETTER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = CUTS[kind[:-1], kind[1:]]
    # The last of several blanks belongs to the word after it, unless the text ends there.
    last = (kind[:-1] >= SPACE) & (kind[1:] > 0) & (kind[1:] < SPACE)
    last[text_ends[(text_ends > 0) & (text_ends < len(data))] - 1] = False
    cut[:-2] |= last
    cut[text_ends] = True
    return np.flatnonzero(cut[1:]) + 1


class Encoder:
    """Codes texts with a tokenizer of the ``tokenizers`` library, each different piece of text once.

    ``spec`` is the tokenizer's JSON. Texts are cut into pieces only for byte-level tokenizers that neither change a text nor add
    a blank before it; other tokenizers, and texts that hold one of the special tokens, get whole texts.
    """

    def __init__(self, spec: str, end_id: int, known_pieces: int = 500_000):
        from tokenizers import Tokenizer

        settings = json.loads(spec)
        cut = settings.get("pre_tokenizer") or {}
        self.tokenizer, self.end = Tokenizer.from_str(spec), np.array([end_id], "<u4").tobytes()
        self.terminals = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.in_pieces = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
                          and not settings.get("normalizer") and not settings["model"].get("dropout"))
        self.special = [t["content"].encode() for t in settings.get("added_tokens", [])]
        self.known_pieces = known_pieces
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def learn(self, pieces: pa.Array) -> None:
        """Code new pieces. A plain word is a single piece for the model too, which saves cutting it up again."""
        plain = pc.match_substring_regex(pieces, WORD) if self.in_pieces else pa.array([False] * len(pieces))
        words, others = byte_strings(pieces.filter(plain)), byte_strings(pieces.filter(pc.invert(plain)))
        ids, sizes, tokenize, number = [], [], self.tokenizer.model.tokenize, attrgetter("id")
        spelt = SPELLING[np.frombuffer(b"\n".join(words), np.uint8)].tobytes().decode("utf-16-le")
        for word in spelt.split("\n") if words else ():
            coded = tokenize(word)
            sizes.append(len(coded))
            ids.extend(map(number, coded))
        for i in range(0, len(others), 5000):
            for coded in self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in others[i:i + 5000]], add_special_tokens=False):
                sizes.append(len(coded))
                ids += coded.ids
        self.known |= zip(words + others, range(len(self.known), len(self.known) + len(pieces)))
        self.ids = np.concatenate([self.ids, np.array(ids, "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.array(sizes, np.int64))])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, closed by the end id."""
        text_ends, data = np.cumsum([len(t) for t in texts]), b"".join(texts)
        ends = np.unique(text_ends[text_ends > 0])
        if self.in_pieces and data:
            ends = piece_ends(np.frombuffer(data, np.uint8), text_ends)
            if any(s in data for s in self.special):
                for i in (i for i, t in enumerate(texts) if any(s in t for s in self.special)):
                    ends = ends[(ends <= text_ends[i] - len(texts[i])) | (ends >= text_ends[i])]
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        different = byte_strings(pieces.dictionary)
        if len(self.known) > self.known_pieces:
            self.forget()
        if missing := [i for i, p in enumerate(different) if p not in self.known]:
            self.learn(pieces.dictionary.take(pa.array(missing)))
        piece = np.array([self.known[p] for p in different], np.int32)[pieces.indices.to_numpy()]
        sizes = self.ends[piece + 1] - self.ends[piece]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[piece] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        stops = (4 * ends[np.searchsorted(offsets, text_ends)]).tolist()
        return [ids[a:b] + self.end for a, b in zip([0, *stops], stops)]


def compress(ids: np.ndarray, terminals: int, least: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the rules (left and right symbol), the number of ids each stands for, and the compressed sequence.

    Each step replaces the pairs that occur at least a sixteenth as often as the most frequent one, and never under ``least``
    times. Where two of them overlap, the more frequent wins. It ends when a step would save less than one symbol in 100.
    """
    symbol, pair, bits = (np.uint16, np.uint32, 16) if terminals <= 60_000 else (np.uint32, np.uint64, 32)
    slot_bits = 16
    seq, rules, sizes = ids.astype(symbol), np.empty((0, 2), symbol), np.ones(terminals, np.uint32)
    while len(seq) > 1 and (free := min((1 << bits) - terminals - len(rules), 1 << slot_bits)) > 0:
        pairs = (seq[:-1].astype(pair) << pair(bits)) | seq[1:]
        found, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(counts >= max(least, counts.max() // 16))
        if not len(often):
            break
        often = often[np.argsort(counts[often], kind="stable")][-free:]
        # One pair per slot of a small table; a less frequent one with the same slot waits for the next step.
        slot = lambda p: (p * pair(0x9E3779B1 if bits == 16 else 0x9E3779B97F4A7C15)) >> pair(2 * bits - slot_bits)
        table, weight = np.zeros(1 << slot_bits, pair), np.zeros((1 << slot_bits), np.int64)
        table[slot(found[often])] = found[often]
        # Equally frequent pairs are ranked at random, so that a passage with many copies shrinks all along its length.
        weight[slot(found[often])] = (counts[often] << slot_bits) + slot(found[often] ^ pair(0x5555))
        slots = slot(pairs)
        gain = np.where(table[slots] == pairs, 2 * weight[slots], 0)
        best = gain > 0
        gain[::2] += 1  # in a run of one id, every other pair wins
        best[:-1] &= gain[:-1] > gain[1:]
        best[1:] &= gain[1:] > gain[:-1]
        uses = np.bincount(slots[best], minlength=1 << slot_bits)
        taken = np.flatnonzero(uses >= least // 4)
        if 100 * uses[taken].sum() < len(seq):
            break
        best &= uses[slots] >= least // 4
        number = np.zeros(1 << slot_bits, symbol)
        number[taken] = terminals + len(rules) + np.arange(len(taken))
        new = np.stack([table[taken] >> pair(bits), table[taken] & pair((1 << bits) - 1)], axis=1).astype(symbol)
        rules, sizes = np.concatenate([rules, new]), np.concatenate([sizes, sizes[new[:, 0]] + sizes[new[:, 1]]])
        at = np.flatnonzero(best)
        seq[at] = number[slots[at]]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
    return rules, sizes[terminals:], seq


class Shard:
    """One row of the store, decoded whole or in part."""

    def __init__(self, row: dict, letters: list[bytes]):
        kind = "<u2" if row["terminals"] <= 60_000 else "<u4"
        self.rules = np.frombuffer(row["rules"], kind).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], kind)
        sizes = np.concatenate([np.ones(row["terminals"], np.int64), np.frombuffer(row["sizes"], "<u4")])
        self.ends = np.cumsum(sizes[self.symbols])
        self.spelt = letters[:row["terminals"]]
        for left, right in self.rules.tolist():
            self.spelt.append(self.spelt[left] + self.spelt[right])

    def read(self, start: int, length: int) -> bytes:
        """``length`` ids from position ``start``, as little-endian 32-bit integers; only symbols that cover them are decoded."""
        if length <= 0:
            return b""
        first = int(np.searchsorted(self.ends, start, side="right"))
        last = int(np.searchsorted(self.ends, start + length))
        skipped = start - (int(self.ends[first - 1]) if first else 0)
        return b"".join([self.spelt[s] for s in self.symbols[first:last + 1].tolist()])[4 * skipped:4 * (skipped + length)]


def _write(spec: str, end_id: int, shard_ids: int, text_bytes: int = 4_000_000):
    def shard(part: int, start: int, ids: list, coded: list[bytes], terminals: int) -> pa.RecordBatch:
        rules, sizes, symbols = compress(np.frombuffer(b"".join(coded), "<u4"), terminals)
        row = {"part": part, "start": start, "doc_ids": ids, "lengths": [len(c) // 4 for c in coded], "terminals": terminals,
               "rules": rules.tobytes(), "sizes": sizes.tobytes(), "symbols": symbols.tobytes()}
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start, held = Encoder(spec, end_id), TaskContext.get().partitionId(), 0, 0
        ids, coded = [], []
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)) // text_bytes
            for _, at in sorted({int(s): i for i, s in reversed(list(enumerate(sizes)))}.items()):
                some = batch.slice(at, int(np.searchsorted(sizes, sizes[at], side="right")) - at)
                for doc_id, code in zip(some.column(0).to_pylist(), encoder.encode([t or b"" for t in some.column(1).to_pylist()])):
                    ids.append(doc_id)
                    coded.append(code)
                    held += len(code) // 4
                    if held >= shard_ids:
                        yield shard(part, start, ids, coded, encoder.terminals)
                        start, held, ids, coded = start + held, 0, [], []
        if ids:
            yield shard(part, start, ids, coded, encoder.terminals)

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 shard_ids: int = 1_000_000) -> None:
    """Code every document with the tokenizer in ``tokenizer_file`` and store the ids in ``folder``, by ascending id.

    ``end_id`` closes each document. A null text is empty and has only the end id. Null ids come first; rows with equal
    ids are ordered by a hash of their text. An empty table gives an empty store. Other columns are not read. A task
    holds one shard, or one document if that is longer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    # The hash also lets a range be cut inside an id that very many rows share.
    order = [F.col("doc_id"), F.xxhash64("text")]
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write(spec, end_id, shard_ids), SHARDS).write.option("compression", "zstd").parquet(folder)


def _letters(terminals: int) -> list[bytes]:
    codes = np.arange(terminals, dtype="<u4").tobytes()
    return [codes[i:i + 4] for i in range(0, len(codes), 4)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters: list[bytes] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if len(letters) != row["terminals"]:
                letters = _letters(row["terminals"])
            shard, ends = Shard(row, letters), np.cumsum(row["lengths"])
            wanted = row["wanted"] if row["wanted"] is not None else range(len(ends))
            out = [(row["part"], row["doc_ids"][k], row["start"] + int(ends[k]) - row["lengths"][k], row["lengths"][k],
                    shard.read(int(ends[k]) - row["lengths"][k], row["lengths"][k])) for k in wanted]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), TOKENS)], schema=TOKENS)


def read_tokens(spark: SparkSession, folder: str, only: DataFrame | None = None) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. With ``only``, a table with a column ``doc_id``, just those documents
    are decoded, each from its own position, and shards without any of them are left out.
    """
    shards = spark.read.parquet(folder)
    # One row per write task.
    parts = shards.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if only is None:
        shards = shards.withColumn("wanted", F.lit(None).cast("array<int>"))
    else:
        places = shards.select("part", "start", F.posexplode("doc_ids").alias("place", "doc_id")).join(only.select("doc_id").distinct(), "doc_id", "left_semi")
        shards = shards.join(places.groupBy("part", "start").agg(F.sort_array(F.collect_list("place")).alias("wanted")), ["part", "start"])
    found = shards.mapInArrow(_read, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
