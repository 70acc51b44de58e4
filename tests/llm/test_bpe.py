"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opslake.llm import bpe, jobs
from opslake.llm.pieces import pretokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    random_words,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text("'' \n\t\xa0\x1c  strevmldSa1²é漢.-🙂", max_size=30)


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
@settings(max_examples=400, deadline=None, database=None)
def test_pretokenize_matches_regex(texts):
    pieces, offsets = pretokenize([text.encode() for text in texts])
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert pieces[start:stop].to_pylist() == [
            m.encode() for m in regex.findall(PRETOKENIZE_PATTERN, text)
        ]


@given(st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
@settings(max_examples=100, deadline=None, database=None)
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_match_tiktoken_across_piece_lengths(tokenizer, library):
    long_word = random_words(1, 800).replace(" ", "")
    lengths = [*range(1, 70), 127, 128, 129, 255, 256, 257, 1000, 4000]
    texts = [
        text[:length]
        for length in lengths
        for text in (long_word, "a" * 4000, "=-" * 2000)
    ]
    ids = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert ids == [library.encode_ordinary(text) for text in texts]


def test_encode_prefers_leftmost_pair_and_whole_token_match():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    encoded = bpe.Tokenizer(ranks).encode([b"aaa", b"xyz", b"xyzx"])
    assert encoded.to_pylist() == [[256, 97], [257], [120, 121, 122, 120]]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Tokenizer({b"a": 0})


def test_merge_table_finds_only_known_pairs():
    left, right = np.divmod(np.arange(20_000, dtype=np.int32), 100)
    table = bpe.MergeTable(left[::2], right[::2], np.arange(10_000, dtype=np.int32))
    ranks = table.ranks(left, right)
    assert ranks[::2].tolist() == list(range(10_000))
    assert ranks[1::2].min() > 10_000


def test_edge_case_and_duplicate_rows_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "twice", "twice"]
    docs = make_documents(spark, texts, [None] * len(texts)).withColumn(
        "token_ids", F.lit("taken")
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer), tokenizer).count() == 0


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [1, None], [-1], [10**9]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    decoded = [row.decoded for row in bpe.decode(df, tokenizer).collect()]
    assert decoded == [None, b"", None, None, None]


def test_job_digests_match_tiktoken(spark, feeds, library):
    result = jobs.tokenize_documents(spark, feeds)
    digests = collect_by_id(result)
    for doc in jobs.read_table(spark, feeds, "documents").collect():
        ids = library.encode_ordinary(doc.text or "")
        row = digests[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
        )
    assert get_physical_plan(result).count("apply(text") == 1
