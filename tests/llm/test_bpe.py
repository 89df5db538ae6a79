"""Tests that the BPE automaton encodes and decodes exactly like the tokenizers library."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import byte_view
from shelfcast.llm.bpe import BpeTokenizer
from shelfcast.llm.bpe_automaton import TokenAutomaton
from shelfcast.llm.bpe_words import character_classes
from shelfcast.llm.queries import bpe_round_trip, load_tokenizer
from tests.llm.support import create_test_df
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"'strevmld aA1.!\n\t\x00\x1c\x85\xa0 é漢😀½",
    "<|endoftext|>",
    "<|",
    "  ",
    "'ll",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_library_and_round_trips(library_tokenizer, texts):
    ids = load_tokenizer().encode_batch(pa.array(texts))
    assert ids.to_pylist() == [library_tokenizer.encode(text).ids for text in texts]
    assert load_tokenizer().decode_batch(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_library_for_arbitrary_ids(library_tokenizer, ids):
    (text,) = (
        load_tokenizer().decode_batch(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    )
    assert text == library_tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None)
@given(st.randoms(use_true_random=False), st.text("ab", min_size=1, max_size=30))
def test_automaton_matches_sequential_merges(rng, word):
    vocabulary = {bytes([byte]): byte for byte in range(256)}
    tokens = [b"a", b"b"]
    merges = []
    for left, right in ((rng.choice(tokens), rng.choice(tokens)) for _ in range(12)):
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append((left, right))
    delimited = "".join(f"[{letter}]" for letter in word).encode()
    for left, right in merges:
        delimited = delimited.replace(
            b"[%b][%b]" % (left, right), b"[%b%b]" % (left, right)
        )
    ids, _ = TokenAutomaton(vocabulary, merges).encode(*byte_view(pa.array([word])))
    assert ids.tolist() == [vocabulary[token] for token in delimited[1:-1].split(b"][")]


def test_character_classes_match_library_for_all_code_points(library_tokenizer):
    classes = character_classes()
    code_points = np.arange(sys.maxunicode + 1)
    non_surrogate = (code_points < 0xD800) | (code_points >= 0xE000)
    for char in "!a1\t":
        same_class = "".join(
            map(chr, code_points[non_surrogate & (classes == classes[ord(char)])])
        )
        assert (
            len(library_tokenizer.pre_tokenizer.pre_tokenize_str(char + same_class))
            == 1
        )


def test_handles_edge_case_rows_and_empty_input(spark, library_tokenizer):
    texts = [None, "", "same", "same", "ab" * 10_000, "long text " * 450_000]
    df = create_test_df(spark, enumerate(texts))
    tokenizer = load_tokenizer()
    encoded_df = df.select("doc_id", tokenizer.encode("text").alias("ids"))
    result = (
        encoded_df.withColumn("text", tokenizer.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["text"].to_pylist() == [text or "" for text in texts]
    expected = [library_tokenizer.encode(text or "").ids for text in texts[:5]]
    assert result["ids"][:5].to_pylist() == expected
    assert (
        create_test_df(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


def test_round_trip_query_returns_token_and_text_digests(
    spark, small_dir, library_tokenizer
):
    expected = []
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(library_tokenizer.encode(row["text"]).ids, "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(bpe_round_trip(spark, small_dir)) == expected


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "words.json").write_text('{"model": {"type": "WordPiece"}}')
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.from_file(tmp_path / "words.json")
