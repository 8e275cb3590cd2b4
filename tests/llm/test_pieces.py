"""Tests that encoding and decoding match the ``sentencepiece`` library."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from patronage.llm import pieces
from patronage.sources.workspace import create_small_table
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, documents


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{pieces.DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def vocabulary() -> pieces.Vocabulary:
    return pieces.load_vocabulary()


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, library, vocabulary):
    rng = random.Random(0)
    vocab_pieces = list(vocabulary.ids)
    edge_cases = [*" ▁\n\r\ta=-.é中\U0010ffff\x00�", "  ", "<s>", "<0x41>"]
    texts = [
        "".join(rng.choices(vocab_pieces, k=rng.randint(1, 30))) for _ in range(2_000)
    ]
    texts += [
        "".join(
            fragment * rng.randint(1, 20) for fragment in rng.choices(edge_cases, k=6)
        )
        for _ in range(1_000)
    ]
    texts += [" " * count + suffix for count in range(70) for suffix in ("", "the")]
    docs = [Doc(doc_id, text) for doc_id, text in enumerate(texts)] + EDGE_CASE_DOCS
    encoded = library.encode(
        [doc.text or "" for doc in docs], add_bos=True, add_eos=True
    )
    expected = [
        (doc.doc_id, len(ids), packed(ids), library.decode(ids), "extra")
        for doc, ids in zip(docs, encoded)
    ]
    docs_df = documents(spark, docs, clashing=True)
    for result_df in (
        pieces.round_trip(docs_df, vocabulary),
        pieces.decode(pieces.encode(docs_df, vocabulary), vocabulary),
    ):
        actual = result_df.select(
            "doc_id", "n_tokens", "ids", "decoded", "_record"
        ).collect()
        assert Counter(map(tuple, actual)) == Counter(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, vocabulary):
    rng = random.Random(0)
    byte_ids = [vocabulary.byte_ids[byte] for byte in b" A\xc3\xa9\xe4\xb8\xad\xff"]
    id_pool = [
        0,
        1,
        2,
        *byte_ids,
        *(vocabulary.ids[piece] for piece in (" ", "  ", " the", "in")),
    ]
    sequences = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(2_000)]
    ids_df = create_small_table(
        spark, [*enumerate(map(packed, sequences)), (2_000, None)], "no int, ids binary"
    )
    decoded = [
        row.decoded
        for row in sorted(pieces.decode(ids_df.coalesce(1), vocabulary).collect())
    ]
    assert decoded == [*map(library.decode, sequences), ""]


def test_round_trip_handles_empty_input_and_null_text(spark, vocabulary):
    assert pieces.round_trip(documents(spark, []), vocabulary).collect() == []
    (row,) = pieces.round_trip(documents(spark, [Doc(1, None)]), vocabulary).collect()
    assert (row.ids, row.decoded) == (packed([1, 2]), "")
