import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tests.llm.made_up import documents, words
from tidelog.llm import packing
from tidelog.llm.packing import WordEncoder, best_fit, pack, pack_documents, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", " \n ", "One two, three.", "One two, three.", "ΣΑΣ Straße İzmir's don't a..b, 12.5€\tx́ \x1c 名前 <|endoftext|>",
         " ".join(words(1, 3000)), " ".join(words(2, 40)), "x" * 5000]


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@cache
def encoder(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return WordEncoder(f.read())


def check(text, name="word_bpe_49k.json"):
    assert np.frombuffer(encoder(name).encode(text), dtype="<u4").tolist() == whole(encoder(name).tokenizer, text)[:-1]


@pytest.mark.parametrize("text", [*TEXTS[1:], "TARİHİ. İ! İ", "K\u212b. \u2126, \u1e9e; ǅ: \u1112\u1161\u11ab. ŉ!"])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_encoded_as_the_whole_text_is(text, name):
    check(text, name)


def test_a_word_is_looked_up_once_for_many_texts(monkeypatch):
    looked_up = []
    look_up = WordEncoder._look_up
    monkeypatch.setattr(WordEncoder, "_look_up", lambda self, words: looked_up.append(words) or look_up(self, words))
    ids = list(encoder("word_bpe_49k.json").encode_all(["one two", "", "two one***", "one\ntwo two"]))
    assert [sorted(words) for words in looked_up] == [["", "one", "one***", "two"]]
    assert ids == [encoder("word_bpe_49k.json").encode(t) for t in ["one two", "", "two one***", "one two two"]]


def test_texts_of_any_length_stay_apart(monkeypatch):
    texts = [t or "" for t in TEXTS]
    want = [encoder("word_bpe_49k.json").encode(t) for t in texts]
    monkeypatch.setattr(packing, "_TOGETHER_CHARS", 50)
    monkeypatch.setattr(packing, "_BLOCK_CHARS", 20)
    assert list(encoder("word_bpe_49k.json").encode_all(texts)) == want


LETTERS = st.text(st.characters(categories=["L"]), min_size=1, max_size=6)
WORDS = st.one_of(LETTERS, st.text(max_size=6), st.sampled_from(["don't", "Σ", "İ", "\u0301", "ß"]))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.tuples(WORDS, st.sampled_from(["", ".", "!", "..", "'s", "\n", "\t", "1"])), max_size=6))
def test_random_unicode_is_encoded_as_the_tokenizer_does(words):
    check(" ".join(a + b for a, b in words))


def test_every_token_has_one_place(spark):
    rows = pack_documents(documents(spark, TEXTS), PATH).collect()
    with open(PATH, encoding="utf-8") as f:
        tokenizer = WordEncoder(f.read()).tokenizer
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = np.array(whole(tokenizer, text), dtype="<u4")
        assert sorted(pieces[i]) == [(n, a, len(ids[a:a + 4096]), zlib.crc32(ids[a:a + 4096].tobytes()))
                                     for n, a in enumerate(range(0, len(ids), 4096))]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096


def test_no_documents(spark):
    assert pack(token_pieces(documents(spark, TEXTS).limit(0), PATH)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(3).integers(1, 60, 400)
    sequence, offset = best_fit(lengths, 100, documents=4, attention=5000, rule=rule)
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 5000
        assert sorted(offset[sequence == s]) == sorted(np.cumsum([0, *own[np.argsort(offset[sequence == s])]])[:-1])


def test_few_sequences_and_too_long_a_piece():
    lengths = np.array([60, 50, 50, 40, 30, 30, 20, 20])
    assert len(set(best_fit(lengths, 100)[0])) == 3
    with pytest.raises(ValueError):
        best_fit(np.array([101]), 100)
