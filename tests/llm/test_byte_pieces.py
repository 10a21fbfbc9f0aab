"""Byte-level BPE: chunks against the whole text, ids against the library, odd rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import byte_pieces


@pytest.fixture(scope="module")
def encoding():
    return byte_pieces.byte_encoding(byte_pieces.byte_ranks(byte_pieces.rank_path()))


# Characters at which splits go wrong most easily, among them a letter that only newer tables know.
AWKWARD = st.text(st.sampled_from("''''  \n\n\tstrevlmd!?.12é² 中՘🙂a"), max_size=120)


@settings(max_examples=600, deadline=None)
@given(AWKWARD, st.integers(1, 20), st.integers(4, 12))
def test_chunks_encode_like_the_whole_text(encoding, text, size, overlap):
    parts = byte_pieces.chunks_of(text, size, overlap)
    assert "".join(parts) == text
    assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_no_chunk_ends_behind_several_blanks(encoding):
    parts = byte_pieces.chunks_of("11 \u20031", 1, 4)
    assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary("11 \u20031")


def test_texts_come_back_and_ids_equal_the_library(table, encoding):
    rows = [(1, None), (2, ""), (3, "a" * 3000), (4, " \n\n  " * 200), (5, "it's <|endoftext|> héé 🙂 " * 90),
            (6, "same"), (6, "same"), (None, "no id"), (8, "\u0000﻿ x")]
    coded = byte_pieces.encoded_bytes(table(rows), encoding, chunk=100, overlap=8)
    got = byte_pieces.decoded_bytes(coded, encoding).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in got) == sorted(
        (str(i), encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)


def test_an_empty_table_gives_no_rows(table, encoding):
    assert byte_pieces.decoded_bytes(byte_pieces.encoded_bytes(table([]), encoding), encoding).count() == 0
