"""Digests of formatted conversations, read back from the formatted text, to compare a run with its input."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.chat import read_turns, unescape

COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            turns = read_turns(text)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            learned = "".join(unescape(text[s["start"]: s["end"]]) for s in spans)
            out.append({"conv_id": conv, "n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                        "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(text)})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [(c, pa.string() if c.endswith("sha256") else pa.int64()) for c in out[0]]))


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Turns, learned text and length of each row of ``format_conversations`` under the default template."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(_digest, COLUMNS)
