import os
from zlib import crc32

import pytest

from tests.llm.made_up import documents, words
from tidelog.llm.piece_lattice import SPACE, Lattice, best_segmentations, decode, decode_documents, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SMALL = {p: (i, s) for i, (p, s) in enumerate({"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.1, "aba": -5.0, SPACE: -1.0,
                                               SPACE + "a": -2.2, SPACE + "ab": -4.0}.items())}


def every_segmentation(text, lattice):
    if not text:
        return [(0.0, ())]
    return [(s + rest, (i, *ids)) for p, (i, s) in lattice.pieces.items() if text.startswith(p)
            for rest, ids in every_segmentation(text[len(p):], lattice)]


@pytest.mark.parametrize("text", ["abab", "ab ba", "a b ab aba", "abababab", " a", "bb"])
def test_best_segmentations_equal_those_of_all(text):
    lattice = Lattice(SMALL, [], -50.0)
    every = sorted((round(s, 6) for s, _ in every_segmentation((" " + text).replace(" ", SPACE), lattice)), reverse=True)
    for n in (1, 3, 6):
        found = lattice.encode(text, n)
        assert [round(s, 6) for s, _ in found] == every[:n]
        assert len({ids for _, ids in found}) == len(found)


def test_texts_come_back_from_every_segmentation(spark):
    from sentencepiece import SentencePieceProcessor
    sp = SentencePieceProcessor(model_file=PATH)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    texts = [None, "", " ", "a  b \n c", "naïve 名前 \U0001F9FF", "=" * 4000, " ".join(words(1, 300))]
    rows = encode_documents(documents(spark, texts), PATH).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    for r in rows:
        assert decode(r["ids"], pieces) == (texts[r["doc_id"]] or "")


def test_tables_of_ids_are_decoded(spark, tmp_path):
    texts = [None, "", " ", "a  b \n c", "naïve 名前 \U0001F9FF", " ".join(words(2, 300))]
    docs = documents(spark, texts)
    rows = decode_documents(encode_documents(docs, PATH), PATH).collect()
    assert len(rows) > len(texts) and all(r["text"] == (texts[r["doc_id"]] or "") for r in rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = best_segmentations(spark, str(tmp_path), PATH).collect()
    assert len(found) == len(rows) and all(r["text_crc32"] == crc32((texts[r["doc_id"]] or "").encode()) for r in found)
