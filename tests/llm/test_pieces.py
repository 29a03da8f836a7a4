"""Test encoding and decoding against the reference tokenizer libraries."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm import pieces, queries, tables
from fleetgauge.llm.backtracking import BacktrackingSplitter
from fleetgauge.llm.byte_pairs import BytePairEncoder
from fleetgauge.llm.piece_model import PieceModel
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, stored
from tests.support import values

FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "\r\n",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\x00",
]
FRAGMENTS += "the ing tion a É é à ß ▁ . , ; ! 's 'll ' 12 ². 漢字 Ж \U0001f9ea".split()
FRAGMENTS += ["<s>", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def model_path():
    return tables.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(
        model_file=str(model_path), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.parse(model_path.read_bytes())


@pytest.fixture(scope="module")
def encoder(model):
    """Return an encoder with a tiny chunk cache to force frequent evictions."""
    return pieces.PieceEncoder(model, slot_bits=4)


@pytest.fixture(scope="module")
def byte_pairs():
    tokenizer_json = tables.resolve_tokenizer_path(queries.PACKING_TOKENIZER).read_text(
        "utf-8"
    )
    return BytePairEncoder(tokenizer_json, slot_bits=4), Tokenizer.from_str(
        tokenizer_json
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 4), max_size=25
    ),
    st.text("abcd", max_size=30),
)
def test_backtracking_matches_merging_for_any_vocabulary_including_ties(scores, text):
    splitter = BacktrackingSplitter(scores)
    assert splitter.split(text) == splitter.merge(text)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_piece_ids_match_sentencepiece(encoder, library, texts):
    expected = [packed(library.encode(text)) for text in texts]
    assert encoder.framed([text.encode() for text in texts]) == expected


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_bpe_ids_match_huggingface_tokenizer(byte_pairs, texts):
    bpe_encoder, tokenizer = byte_pairs
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in bpe_encoder.encode([text.encode() for text in texts])
    ] == expected


def test_encoding_invalid_utf8_matches_sentencepiece(encoder, library):
    # These byte strings are deliberately invalid UTF-8.
    texts = [b"ab\xffcd", b"\xe2\x96", b"a \xf0\x9f\xa7 b"]
    assert encoder.framed(texts) == [packed(library.encode(text)) for text in texts]


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    token_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        198,
        172,
        229,
        153,
        132,
        243,
        162,
        500,
        31999,
    ]
    sequences = [rng.choices(token_ids, k=rng.randint(0, 7)) for _ in range(3000)]
    decoded = pieces.PieceDecoder(model).decode(list(map(packed, sequences)))
    assert decoded == [library.decode(ids) for ids in sequences]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_dataframe_encode_decode_round_trip(spark, model_path, library, rows):
    encoded_df = pieces.encode(documents(spark, rows), model_path)
    expected = [(doc_id, packed(library.encode(text or ""))) for doc_id, text in rows]
    assert values(encoded_df, "doc_id", "ids") == sort_rows(expected)
    decoded_df = pieces.decode(
        encoded_df.union(spark.sql("SELECT 0, NULL")), model_path
    )
    expected = [(doc_id, text or "") for doc_id, text in [*rows, (0, None)]]
    assert values(decoded_df, "doc_id", "decoded") == sort_rows(expected)


def test_report_contains_hashes_of_ids_and_decoded_text(spark, sample_dir, library):
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text)
        payloads = packed(ids), library.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    result = queries.piece_encoding(spark, sample_dir)
    assert values(result, *result.columns) == sorted(expected)


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="merge"):
        PieceModel.parse(b"\x12\x02\x18\x01\x1a\x00")
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(
            tables.resolve_tokenizer_path("word_bpe_49k.json").read_text("utf-8")
        )
