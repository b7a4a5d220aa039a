"""Encoding and decoding against the tokenizers library."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regsnap.llm import bpe

LIBRARY = Tokenizer.from_file(bpe.default_vocabulary())
OWN = bpe.read_vocabulary(bpe.default_vocabulary())

ODD = ["", " ", "It's the END<|endoftext|>of it's<|startoftext|>", "<|endoftext|", "ΑΣ Σίσυφος İstanbul ǅ ﬁ K",
       "a\x1cb \x85 c​d é É", "日本語 テスト 12３४ ½ Ⅷ", "zqxj" * 500, "don''t 're're !!??\n\t--", "🙂🙃 👩‍👩‍👧", "aaaaaaaaaaa"]


def same(texts):
    got = OWN.round_trip(pa.array(texts, pa.string())).to_pylist()
    for text, row in zip(texts, got):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == LIBRARY.decode(ids, skip_special_tokens=False)


def test_odd_texts():
    same(ODD + [None])


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF, exclude_categories=["Cn", "Cs"]), max_size=40))
def test_any_text(text):
    same([text])


def test_stored_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = bpe.encode(docs, OWN).select("text", "tokens").collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens.ids == ids and row.tokens.decoded == LIBRARY.decode(ids, skip_special_tokens=False)


def test_long_words():
    same(["a" * 100_000, "ab" * 30_000 + "!" * 30_000, "é" * 20_000])
