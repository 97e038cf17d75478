"""Token store: exact round trips, reading in the middle, and the same ids as coding whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tillflow.llm.token_store import Encoder, Shard, _letters, compress, read_tokens, write_tokens

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
ENCODERS = {name: (Encoder(open(path, encoding="utf-8").read(), 2), Tokenizer.from_file(path)) for name, path in FILES.items()}
# Made-up scraps of text around which tokenizers cut differently.
SCRAPS = ["a", "It's", "l'eau", " 'll", "  ", " ", "\n", "\t", "\x0b", "\x1c", " ", " ", "\u0085", "é", "×", "÷", "ß", "œ", "12", "½", "²", "!?", "'", "''s", "_",
          "<|endoftext|>", "<|endof", "日本", "🙂", "é", "\x00", "Word", "naïve café"]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(SCRAPS), max_size=12).map("".join), max_size=4))
def test_same_ids_as_whole_texts(name, texts):
    encoder, tokenizer = ENCODERS[name]
    coded = [np.frombuffer(c, "<u4").tolist() for c in encoder.encode([t.encode() for t in texts])]
    assert coded == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize("terminals", [300, 70_000])
def test_any_passage_of_a_compressed_shard(terminals):
    rng = np.random.default_rng(3)
    phrase = rng.integers(0, terminals, 40)
    ids = np.concatenate([phrase, np.zeros(500, int), *(phrase if i % 3 else rng.permutation(phrase) for i in range(200)), [terminals - 1]]).astype("<u4")
    rules, sizes, symbols = compress(ids, terminals)
    assert len(rules) and len(symbols) < len(ids) / 2
    shard = Shard({"terminals": terminals, "rules": rules.tobytes(), "sizes": sizes.tobytes(), "symbols": symbols.tobytes()}, _letters(terminals))
    for start, length in [(0, len(ids)), (len(ids) - 1, 1), (5, 0), *zip(rng.integers(0, 8000, 300), rng.integers(0, 300, 300))]:
        assert shard.read(int(start), int(length)) == ids[start:start + length].tobytes()


def test_store_round_trip(spark, tmp_path):
    tokenizer = ENCODERS["byte_bpe_50k.json"][1]
    texts = ["some words ", None, "", "again and again " * 3000, "<|endoftext|>", "é\n\n x"]
    rows = [(i * 3 if i else None, texts[i % 6] and texts[i % 6] + str(i), "x") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").selectExpr("*", "1 start", "2 part").repartition(4)
    write_tokens(docs, f"{tmp_path}/store", FILES["byte_bpe_50k.json"], end_id=2, shard_ids=5000)
    start, wanted = 0, {}
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted[doc_id] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    row = lambda r: (r["doc_id"], (r["start"], r["n_tokens"], bytes(r["ids"])))
    assert dict(map(row, read_tokens(spark, f"{tmp_path}/store").collect())) == wanted
    some = spark.createDataFrame([(3,), (9,), (9,), (120,), (121,), (None,)], "doc_id long")
    assert dict(map(row, read_tokens(spark, f"{tmp_path}/store", some).collect())) == {i: wanted[i] for i in (3, 9, 120)}


def test_empty_and_repeated_rows(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", FILES["byte_bpe_50k.json"], end_id=2)
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0
    write_tokens(spark.createDataFrame([(4, "b"), (4, "b"), (4, None)], "doc_id long, text string"), f"{tmp_path}/same", FILES["byte_bpe_50k.json"], end_id=2)
    assert sorted((r["start"], r["n_tokens"]) for r in read_tokens(spark, f"{tmp_path}/same").collect()) in ([(0, 1), (1, 2), (3, 2)], [(0, 2), (2, 1), (3, 2)], [(0, 2), (2, 2), (4, 1)])
