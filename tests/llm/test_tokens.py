"""Encoding, token files and packing against the tokenizers library, on small made-up texts."""


import numpy as np
import pytest
from tokenizers import Tokenizer

from consigna.llm import bpe, packing, token_files
from consigna.llm.tokens import default_tokenizer
from consigna.session import fresh_folder

TEXTS = [None, "", " ", "plain words here", "a  b   c\n \n d\t\x1c e", "x<|endoftext|> y", "aaaaaaa 12345 !!!", "\xa0é́ 🙂 ñ",
         "long " * 5000, "plain words here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "s", "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, token_ids string").repartition(3)


@pytest.fixture(scope="module")
def wanted():
    library = Tokenizer.from_file(default_tokenizer())
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_codec_agrees_with_the_library_and_returns_the_text(docs, wanted):
    path = default_tokenizer()
    rows = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert {r.doc_id: r.token_ids for r in rows} == wanted
    assert all(r.decoded == (r.text or "") for r in rows)


def test_token_files_keep_order_and_give_single_documents(spark, docs, wanted):
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(docs, path, default_tokenizer(), block_docs=3)
    rows = token_files.read_token_files(spark, path).join(token_files.shard_starts(spark, path), "shard").collect()
    at = 0
    for r in sorted(rows, key=lambda r: r.doc_id):
        assert r.start_in_shard + r.shard_start == at
        assert np.frombuffer(r.token_bytes, "<u4").tolist() == [*wanted[r.doc_id], 2]
        at += r.n_tokens
    assert [r.doc_id for r in token_files.read_token_files(spark, path, doc_id=3).collect()] == [3]


def test_packing_places_every_id_once(docs, wanted):
    rows = packing.pack_documents(docs, default_tokenizer(), length=64).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += np.frombuffer(r.token_bytes, "<u4").tolist()
    assert found == {i: [*x, 1] for i, x in wanted.items()}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1)


def test_serving_keeps_sources_near_their_shares():
    source, tokens = np.repeat([0, 1], [600, 200]), np.full(800, 10)
    order = packing.serving_order(source, tokens, np.array([0.75, 0.25]), np.zeros(2))
    part = np.cumsum(source[order] == 1) - 0.25 * np.arange(1, 801)
    assert sorted(order) == list(range(800)) and abs(part).max() <= 1


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert bpe.encode_documents(none, default_tokenizer()).count() == 0
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(none, path, default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0
