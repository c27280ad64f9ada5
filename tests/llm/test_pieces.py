from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterlake.errors import InvalidArgument
from meterlake.llm import pieces
from meterlake.llm.corpus import resolve_tokenizer_path
from meterlake.llm.pieces import PieceModel, decode, encode, round_trip
from meterlake.llm.queries import PIECE_MODEL
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    assert_other_columns_preserved,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text(" ▁\n\r=-abethé漢🙂"), max_size=8))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(row_ids) or "" for row_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("long_word", [0, 40, 10**6])
def test_round_based_and_heap_merges_break_ties_identically(
    model, library, monkeypatch, long_word
):
    monkeypatch.setattr(pieces, "LONG_WORD", long_word)
    rng = Random(1)
    parts = [" ", " " * 7, "a", "aaa", "-", "=", "th", "e", "ing", "\r", "é", "🙂"]
    texts = ["".join(rng.choices(rng.sample(parts, 3), k=n % 70)) for n in range(600)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = Random(2)
    id_pool = [
        *range(3),
        *library.encode("a  b é▁"),
        *[byte + 3 for byte in b" \xff\xe2\x96\x81\xc3"],
    ]
    id_sequences = [rng.choices(id_pool, k=n % 9 + 1) for n in range(3000)]
    assert model.decode(pa.array(id_sequences)).to_pylist() == library.decode(
        id_sequences
    )
    edge_case_ids = pa.array([None, [], [None], [-1], [model.size]])
    assert model.decode(edge_case_ids).to_pylist() == [
        "",
        "",
        *[library.decode([library.unk_id()])] * 3,
    ]


def test_round_trip_matches_encode_then_decode_on_edge_case_rows(spark, model, library):
    docs = make_edge_case_documents(spark)
    for decoded_df in (round_trip(docs, model), decode(encode(docs, model), model)):
        assert_other_columns_preserved(decoded_df, "ids", "decoded")
        rows = decoded_df.collect()
        assert len(rows) == len(EDGE_CASE_DOCS)
        for row in rows:
            assert row.ids == library.encode(row.text or "")
            assert row.decoded == (row.text or "").replace("▁", " ")


def test_invalid_utf8_is_replaced(spark, model):
    # Deliberately corrupted: the middle byte is not valid UTF-8.
    corrupt_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert round_trip(corrupt_df, model).select("decoded").first()[0] == "a�b"


def test_rejects_model_with_normaliser(tmp_path):
    # The file's last fields control whether repeated spaces are collapsed; enable that option.
    original = Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    (tmp_path / "squeezing.model").write_bytes(original[:-3] + b"\x01" + original[-2:])
    with pytest.raises(InvalidArgument, match="no normaliser"):
        PieceModel.load(str(tmp_path / "squeezing.model"))
