"""Token ids with word ends against a public tokenizer library."""

from __future__ import annotations

import os
import random

import corpora
from tokenizers import Tokenizer

from vitrine.llm import word_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["ΑΣ ΣΑΣ Σ", "İstanbul DIŞ", "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>", " \x1c\x1d\x85 x​y", "é É ﬁ ½ ²3", "don't I'LL we'Re 's 'should", "🙂🙃語 中文字符"]


def test_token_ids_are_those_of_the_library(spark):
    rng = random.Random(0)
    texts = corpora.repeating_texts(2, 30) + ODD + ["a" * 5_000, "ab" * 3_000, "abc" * 2_001]
    texts += [" ".join("".join(rng.choice("aeionrst'éü") for _ in range(rng.randrange(1, 25))) for _ in range(200)) for _ in range(20)]
    docs = corpora.with_clashing_columns(corpora.documents(spark, texts))
    library = Tokenizer.from_file(VOCABULARY)
    rows = word_bpe.encode_documents(docs, VOCABULARY).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id - 1] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_are_remembered_for_a_while_only(monkeypatch):
    monkeypatch.setattr(word_bpe, "CACHED_WORDS", 10)
    codec, library = word_bpe.WordCodec(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for k in range(100):
        text = f"river{k % 30} stones{k % 7}"
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert len(codec._known) < 20


def test_empty_tables(spark):
    assert word_bpe.encode_documents(corpora.empty(spark)).count() == 0
