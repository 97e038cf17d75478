"""Toxicity scores that see through disguised spelling.

A text is taken as the output of a noisy channel: the writer meant a word and replaced letters by look-alikes
(``1d10t``), put signs or blanks between them (``i d i o t``) or repeated them (``idiooot``). Every such token spans a
lattice of readings, in which a sign or blank may also end a word, and Viterbi decoding under a character language
model of the corpus picks the likeliest. That can be the plain one.
Words restored this way are weighed with word beginnings that labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.simhash import simhash_groups
from tillflow.session import materialize

#: Letters that a sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "¡": "i", "£": "l",
}
#: Log-probabilities of the channel's moves.
REPLACED, REPEATED, INSERTED = math.log(0.2), math.log(0.3), math.log(0.1)
GRAM, BINS = 4, 1 << 18
#: Single characters set apart by white space, which ``JOINT`` stands for once they are one token.
SPACED, JOINT = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)"), "\u2060"
GAP = r"[\s\v\x1c-\x1f\x{85}\pZ]"
MAYBE_SPACED = rf"(?:^|{GAP})\S(?:{GAP}+\S){{2}}(?:{GAP}|$)"
REPEATS = re.compile(r"(.)\1")
EDGES = " \t\n.,;:?\"')[]{}<>«»“”„…&%*#~=-_/\\" + JOINT


def _bin(gram: str) -> int:
    h = 0
    for c in gram:
        h = (h * 1_000_003 + ord(c)) % 2**32
    return (h ^ h >> 13) % BINS


def count_grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Counts by bin of the character runs, up to ``GRAM`` long, of the words in a text.

    ``letters`` tells for each code point whether it is a letter. One "^" stands for all that lies between two
    words; a run may begin or end with it, but not reach across.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    inside = letters[np.minimum(points, len(letters) - 1)]
    stays = inside.copy()
    stays[0] = True
    stays[1:] |= inside[:-1]
    points, inside = np.where(inside, points, ord("^"))[stays].astype(np.uint32), inside[stays]
    counts, runs = np.zeros(BINS, np.int64), np.zeros(len(points) + 1, np.uint32)
    open_runs = np.ones(len(points) + 1, bool)
    for size in range(1, min(GRAM, len(points)) + 1):
        runs = runs[: len(points) - size + 1] * np.uint32(1_000_003) + points[size - 1:]
        open_runs = open_runs[: len(runs)]
        counts += np.bincount(((runs ^ runs >> np.uint32(13)) & np.uint32(BINS - 1))[open_runs], minlength=BINS)
        if size > 1:
            open_runs = open_runs & inside[size - 1:]
    return counts


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = np.fromiter((chr(i).isalpha() for i in range(0x32000)), bool)
    counts = np.zeros(BINS, np.int64)
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for i in range(0, len(texts), 200):
            counts += count_grams(" ".join(texts[i: i + 200]), letters)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found])], names=["bin", "n"])


class CharacterModel:
    """Interpolated character model over hashed counts; unseen runs fall back to shorter ones."""

    MOST_KNOWN = 200_000  # chances kept at hand

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.total = float(counts.sum()) / GRAM + 1
        self.known: dict[str, float] = {}

    def log_chance(self, before: str, letter: str) -> float:
        """Log-probability of ``letter`` after the characters ``before``."""
        gram = before[1 - GRAM:] + letter
        if gram not in self.known:
            if len(self.known) >= self.MOST_KNOWN:
                self.known.clear()
            chance = 1 / 64
            for size in range(1, len(gram) + 1):
                seen = self.counts[_bin(gram[-size:])]
                base = self.counts[_bin(gram[-size:-1])] if size > 1 else self.total
                chance = (min(seen, base) + 4 * chance) / (base + 4)
            self.known[gram] = math.log(chance)
        return self.known[gram]


def character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Learn the character model from every word of every document. The driver gets at most ``BINS`` sums."""
    counts = np.zeros(BINS, np.float32)
    sums = docs.select(F.col(text_col).cast("string")).mapInArrow(_count_partition, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    counts[table["bin"].to_numpy(np.int64)] = table["n"].to_numpy(np.float32)
    return CharacterModel(counts)


def decode(token: str, model: CharacterModel) -> str:
    """The likeliest words behind a disguised token: Viterbi over the readings of each of its characters."""
    paths: dict[str, tuple[float, tuple | None]] = {"^": (0.0, None)}  # by the last characters read: score, and the letters on the way
    last = ""
    for c in token:
        moves: dict[str, tuple[float, tuple | None]] = {}
        readings = [(c, 0.0)] if c.isalpha() else [(x, REPLACED) for x in LOOKALIKES.get(c, "")]
        skip = 0.0 if c == JOINT else REPEATED if c == last else None if c.isalpha() else INSERTED
        for context, (score, out) in paths.items():
            steps = [((context + x)[1 - GRAM:], score + cost + model.log_chance(context, x), (out, x)) for x, cost in readings]
            if skip is not None:
                steps.append((context, score + skip, out))
            if not c.isalpha() and context != "^":
                steps.append(("^", score + (0.0 if c == JOINT else INSERTED) + model.log_chance(context, "^"), (out, " ")))
            for state, value, word in steps:
                if state not in moves or value > moves[state][0]:
                    moves[state] = value, word
        # Blanks do not end a run of one letter.
        paths, last = moves, last if c == JOINT else c
    ends = [(score + (model.log_chance(context, "^") if context != "^" else 0.0), out) for context, (score, out) in paths.items()]
    out, letters = max(ends, key=lambda end: end[0])[1], []
    while out:
        out, letter = out
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def restore(token: str, model: CharacterModel) -> str:
    """A token of lower-case text as plain words, set apart by blanks: itself unless its spelling may be disguised."""
    core = token.strip(EDGES)
    if core.isalpha() and not REPEATS.search(core):
        return core
    return decode(core, model) if any(map(str.isalpha, core)) else ""


def tokens_of(texts: pa.Array) -> pa.ListArray:
    """Lower-case tokens of each text, cut at white space; single characters set apart by white space are one token."""
    texts = pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    if pc.any(spaced := pc.match_substring_regex(texts, MAYBE_SPACED)).as_py():
        texts = pa.array([SPACED.sub(lambda m: JOINT.join(m[0].split()), t) if s else t for t, s in zip(texts.to_pylist(), spaced.to_pylist())], pa.string())
    return pc.utf8_split_whitespace(texts)


def beginnings(words: str) -> set[str]:
    """What words are known by: the first four, five and six letters of each, and all of it."""
    return {b for word in words.split() if len(word) > 2 for b in (*(word[:n] for n in (4, 5, 6) if len(word) > n), f"{word}$")}


class Evidence(dict):
    """Toxic evidence of each token, worked out when it is first met."""

    def __init__(self, lexicon: dict[str, float], model: CharacterModel, most: int = 200_000):
        self.lexicon, self.model, self.most = lexicon, model, most
        self.heads = {b[:3] for b in lexicon}

    def __missing__(self, token: str) -> float:
        if len(self) >= self.most:
            self.clear()
        words = [w for w in restore(token, self.model).split() if w[:3] in self.heads]
        found = sum(max((self.lexicon.get(b, 0.0) for b in beginnings(w)), default=0.0) for w in words)
        self[token] = found
        return found

    def signs(self, texts: pa.Array, rows: int = 2_000) -> np.ndarray:
        """What the classifier sees of each text: its toxic evidence, in all and by length, and a constant."""
        out = [np.empty((0, 3))]
        for i in range(0, len(texts), rows):
            lists = tokens_of(texts.slice(i, rows))
            coded = lists.flatten().dictionary_encode()
            lengths = np.diff(lists.offsets.to_numpy())
            known = np.array([self[t] for t in coded.dictionary.to_pylist()], np.float64)
            total = np.bincount(np.repeat(np.arange(len(lists)), lengths), known[coded.indices.to_numpy()], len(lists))
            out.append(np.column_stack([np.log1p(total), np.log1p(1000 * total / (lengths + 20)), np.ones(len(lists))]))
        return np.concatenate(out)


@dataclass
class ToxicityModel:
    """A character model, weights of toxic word beginnings, and the classifier's coefficients."""

    characters: CharacterModel
    lexicon: dict[str, float]
    weights: list[float]

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row, null and empty texts included."""
        # At most BINS counts and max_beginnings weights.
        shared = docs.sparkSession.sparkContext.broadcast((self.characters.counts, self.lexicon))
        weights = np.array(self.weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, lexicon = shared.value
            evidence = Evidence(lexicon, CharacterModel(counts))
            for batch in batches:
                scores = 1 / (1 + np.exp(-evidence.signs(batch.column(1)) @ weights))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

        return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "doc_id long, score double")


def _count_beginnings(shared):
    """Task that counts, by half of the sample, in how many toxic and clean documents each beginning occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        known: dict[str, set[str]] = {}
        model = CharacterModel(shared.value)
        for batch in batches:
            for tokens, toxic, half in zip(tokens_of(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:])):
                found: set[str] = set()
                for token in set(tokens.as_py()):
                    if token not in known:
                        if len(known) >= 50_000:
                            known.clear()
                        known[token] = beginnings(restore(token, model))
                    found |= known[token]
                for b in found:
                    counts[b][2 * half + toxic] += 1
        table = np.array(list(counts.values()), np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *map(pa.array, table.T)], names=["beginning", "c0", "t0", "c1", "t1"])

    return run


def _weigh(table: pd.DataFrame, clean: np.ndarray, toxic: np.ndarray, share: float) -> dict[str, float]:
    """Log-odds of the beginnings that occur in toxic documents far more often than chance explains."""
    seen = clean + toxic
    surprise = (toxic - share * seen) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    odds = np.log((toxic + share) / (clean + 1 - share) * (1 - share) / share)
    good = (toxic >= 3) & (surprise > 4.5) & (odds > 1.5)
    return dict(zip(table["beginning"][good], odds[good].round(4).tolist()))


def _fit(signs: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Coefficients of a logistic regression, by Newton's method."""
    w = np.zeros(signs.shape[1])
    keep = np.diag([ridge, ridge, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-signs @ w))
        step = np.linalg.solve((signs * (p * (1 - p))[:, None]).T @ signs + keep, signs.T @ (toxic - p) - keep @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_rows: int = 8_000, max_beginnings: int = 50_000) -> ToxicityModel:
    """Learn a toxicity model: the character model from all documents, the rest from labelled ones.

    About ``max_rows`` labelled documents are used, drawn by a hash of their id; more do not make the fit
    better. Of near copies with the same label one counts. With no toxic or no clean label every score is the share
    of toxic labels. Rows with a null id or label teach nothing.
    """
    spark = docs.sparkSession
    model = character_model(docs, text_col)
    labelled = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), (F.col(label_col) > 0).cast("int").alias("toxic"))
    part = min(1.0, max_rows / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(1_000_000 * part))
    found = materialize(
        docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(drawn), "labelled_id")
        .select("text", "toxic", F.xxhash64("text").alias("row")), "toxicity-labelled")
    copies = simhash_groups(found, id_col="row").select(F.col("doc_id").alias("row"), "component_id").distinct()
    sample = materialize(
        found.join(copies, "row").dropDuplicates(["component_id", "toxic"])
        .select("text", "toxic", F.pmod(F.xxhash64("component_id"), F.lit(2)).cast("int").alias("half")), "toxicity-sample")
    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    n, toxic = sum(sizes.values()), sum(v for (_, t), v in sizes.items() if t)
    share = toxic / n if n else 0.0
    if not 0 < share < 1:
        return ToxicityModel(model, {}, [0.0, 0.0, math.log((share + 1e-3) / (1 - share + 1e-3))])

    shared = spark.sparkContext.broadcast(model.counts)
    counted = sample.mapInArrow(_count_beginnings(shared), "beginning string, c0 long, t0 long, c1 long, t1 long")
    sums = counted.groupBy("beginning").agg(*(F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1")))
    table = sums.where("t0 + t1 >= 3").withColumn("odds", F.expr("(t0 + t1) / (c0 + c1 + 1)")).where(
        F.col("odds") > share / (1 - share)).orderBy(F.desc("odds"), F.desc(F.expr("t0 + t1")), "beginning").limit(max_beginnings).toPandas()
    c0, t0, c1, t1 = (table[c].to_numpy(np.float64) for c in ("c0", "t0", "c1", "t1"))
    # Each half is judged by what the other half taught, so that the classifier meets evidence as unseen text gives it.
    halves = [_weigh(table, c1, t1, share), _weigh(table, c0, t0, share)]
    lexicon = _weigh(table, c0 + c1, t0 + t1, share)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CharacterModel(shared.value)
        judges = [Evidence(half, model) for half in halves]
        for batch in batches:
            half = batch.column(2).to_numpy()
            signs = np.where(half[:, None] == 0, *(j.signs(batch.column(0)) for j in judges))
            yield pa.RecordBatch.from_arrays([pa.array(signs[:, 0]), pa.array(signs[:, 1]), batch.column(1)], names=["total", "rate", "toxic"])

    seen = sample.mapInArrow(look, "total double, rate double, toxic int").toPandas()
    signs = np.column_stack([seen["total"], seen["rate"], np.ones(len(seen))])
    return ToxicityModel(model, lexicon, _fit(signs, seen["toxic"].to_numpy(np.float64)))
