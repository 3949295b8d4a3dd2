"""Test encoding and decoding against the SentencePiece library."""

import hashlib
import itertools
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayline.errors import ModelError
from stayline.llm import queries
from stayline.llm.piece_model import PieceModel
from stayline.llm.tokenizing import (
    DEFAULT_MODEL_FILE,
    BacktrackingEncoder,
    PieceCodec,
    Tokenizer,
)
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column_values,
    make_documents,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    ");",
    "the",
    "in",
    "er",
    "a",
    "=",
    "-",
    "<s>",
    "é",
    "ß",
    "中",
    "🧠",
]


@pytest.fixture(scope="module")
def model_bytes() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def codec(model_bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(model_bytes))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece(library, codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_handles_tied_merges_and_single_pieces(library, codec):
    texts = [
        character * length + suffix
        for character in " =a\r"
        for length in range(70)
        for suffix in ("", "x")
    ]
    texts += [
        library.id_to_piece(token_id) for token_id in range(0, library.vocab_size(), 7)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 3) | st.integers(0, 300) | st.sampled_from([198, 172, 28705])
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(library, codec, id_lists):
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_bpe_merging_with_random_scores(seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices("ab", k=rng.randint(1, 5))): rng.randint(0, 6)
        for _ in range(25)
    }
    encoder = BacktrackingEncoder(scores)
    for _ in range(30):
        pieces = rng.choices("aaabbbc", k=40)
        text = "".join(pieces)
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(itertools.pairwise(pieces))
            if a + b in scores
        ]:
            i = min(merges)[1]
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        assert encoder.pieces(text) == pieces


def test_tokenizer_handles_edge_case_duplicate_and_long_texts(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 200_000), "=" * 50_000]
    docs = make_documents(spark, texts)
    tokenizer = Tokenizer.load(spark)
    expected = [library.encode(text or "") for text in texts]
    assert collect_column_values(docs, tokenizer.encode("text")) == expected
    assert collect_column_values(docs, tokenizer.decode(tokenizer.encode("text"))) == [
        text or "" for text in texts
    ]
    assert collect_column_values(docs.limit(0), tokenizer.round_trip("text")) == []

    ids_df = create_literal_df(
        spark,
        enumerate([None, [], [None], [-1, 10**12]]),
        "doc_id long, ids array<long>",
    )
    assert collect_column_values(ids_df, tokenizer.decode("ids")) == [
        "",
        "",
        library.decode([0]),
        library.decode([0, 0]),
    ]
    invalid_utf8_df = docs.limit(1).withColumn("text", F.lit(b"a\xffb").cast("string"))
    assert collect_column_values(invalid_utf8_df, tokenizer.encode("text")) == [
        library.encode("a\ufffdb")
    ]


def test_rejects_invalid_and_unsupported_models(model_bytes):
    unigram_model = model_bytes.replace(
        b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01"
    )
    for content in (b"", b"\xff" * 20, unigram_model):
        with pytest.raises(ModelError):
            PieceModel.parse(content)


def test_token_digests_match_sentencepiece_on_sample_documents(
    spark, each_data_dir, library
):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = library.encode(text or "")
        digest_inputs = (",".join(map(str, ids)), library.decode(ids))
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs],
        )

    result_df = queries.token_digests(spark, each_data_dir)
    docs = (
        queries.read_corpus_table(spark, each_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(result_df, itertools.starmap(build_expected_row, docs))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count(") ArrowEvalPython") == 1
    )
