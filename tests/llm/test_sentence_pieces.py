"""Piece encoding against the model's own library: ids, source spans, normalisation and decoding."""

import hashlib
import os

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from llm_rows import rows_of
from panelcast.llm.sentence_pieces import CharacterMap, PieceEncoder, decode_ids, encode_texts, model_path

# Texts made up for the tests.
TEXTS = ["", " ", "a", "  two  spaces ", "tab\tand\nline", "▁mark ▁▁ x", "漢字 and 𝄞 \U0001F600é", "ﬁ ① ｱﾞ 　x ½", "é \u0000 \x01z",
         "no" * 3000, "Zm9vYmFy" * 50 + " end", "١٢٣ 1234.50 <s> </s> <0x41>", "word " * 5000, "\r\n   ​"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_path())


def test_ids_and_spans_equal_the_library(library):
    encoder = PieceEncoder(model_path())
    for text in TEXTS:
        ids, begins, ends = encoder.encode(text)
        want = library.encode(text, return_type="proto")
        assert list(zip(ids, begins, ends)) == [(piece.id, piece.begin, piece.end) for piece in want.pieces], text


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf", "nfkc"])
@pytest.mark.parametrize("join", [True, False])
@pytest.mark.parametrize("prefix", [True, False])
def test_normalisation_with_a_full_map_equals_the_library(rules, join, prefix):
    want = SentencePieceNormalizer(rule_name=rules, remove_extra_whitespaces=join, add_dummy_prefix=prefix,
                                   escape_whitespaces=True)
    own = CharacterMap(want.decompile(), prefix, join)
    for text in TEXTS:
        normal, source = own.normalise(text)
        wanted, places = want.normalize(text, with_offsets=True)
        assert normal == wanted, text
        sizes = [0]
        for character in text:
            sizes.append(sizes[-1] + len(character.encode()))
        assert not normal or source.tolist() == [sizes[p] for p in places], text


def test_documents_round_trip(spark, documents, library):
    pieces = encode_texts(documents, model_path())
    assert pieces.columns == ["doc_id", "ids", "begins", "ends"]
    want = sorted(((row["doc_id"], library.encode(row["text"] or "")) for row in documents.select("doc_id", "text").collect()),
                  key=repr)
    assert rows_of(pieces.select("doc_id", "ids")) == want
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    decoded = {(i, tuple(ids), digest(text)) for i, ids, text in decode_ids(pieces, model_path()).collect()}
    assert decoded == {(i, tuple(ids), digest(library.decode(ids) if ids else "")) for i, ids in want}
    at_once = encode_texts(documents, model_path(), decode=True).select("doc_id", "ids", "decoded").collect()
    assert {(i, tuple(ids), digest(text)) for i, ids, text in at_once} == decoded


def test_spans_cover_the_source(spark, odd_documents):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in odd_documents.select("doc_id", "text").collect()}
    for doc_id, _, begins, ends in encode_texts(odd_documents, model_path()).collect():
        text = texts[doc_id]
        assert b"".join(text[a:b] for a, b in zip(begins, ends)) == text


def test_default_model_lies_in_the_tokenizer_folder():
    assert os.path.dirname(model_path()) == os.environ["TOKENIZER_DIR"].rstrip("/")
