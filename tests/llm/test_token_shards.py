"""Tests for the wavelet matrix, token encoder and on-disk token shards."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabtally.llm.queries import token_index
from cabtally.llm.token_shards import Shard, TokenShards
from cabtally.llm.tokenizing import Encoder, supports_word_splitting
from cabtally.llm.wavelet import WaveletMatrix
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import edge_case_rows, read_column_mapping

TEXT_FRAGMENTS = [*" \n\t\u00a0\u2003aÉ×'.7", "  ", "'s", "?!", "<|endoftext|>"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts) -> list[list[int]]:
    encoded = Tokenizer.from_file(tokenizer_file()).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 1, 2, 511, 512, 3000]),
    st.floats(1.05, 9),
)
def test_access_rank_and_select_match_uncompressed_sequence(
    seed, length, zipf_exponent
):
    rng = np.random.default_rng(seed)
    tokens = (rng.zipf(zipf_exponent, length) % 70_000).astype(np.uint32)
    shard = Shard(np.array([1]), np.array([length]), WaveletMatrix.of(tokens))
    matrix = Shard.from_bytes(shard.to_bytes()).tokens

    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in {*tokens[:5].tolist(), 70_001}:
        start, stop = sorted(rng.integers(length + 1, size=2))
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert matrix.count(token, start, stop) == (tokens[start:stop] == token).sum()


def test_shard_size_is_near_entropy_and_corruption_is_detected():
    tokens = np.random.default_rng(0).geometric(0.5, 100_000).astype(np.uint32) + 50_000
    serialized = Shard(
        np.array([1]), np.array([len(tokens)]), WaveletMatrix.of(tokens)
    ).to_bytes()
    assert 8 * len(serialized) / len(tokens) < 2.2
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(serialized[:-1])


@pytest.mark.parametrize(
    "name, by_words", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_encoder_ids_match_reference_tokenizer(name, by_words):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, by_words)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert supports_word_splitting(tokenizer_json) == by_words

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        token_ids, offsets = encoder.encode(texts)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_ids_match()
    assert_ids_match.hypothesis.inner_test(
        [f" a{chr(code_point)}b" for code_point in range(0x530)]
    )


def test_edge_case_rows_round_trip_in_order_and_are_searchable(
    spark, odd, tmp_path, like_a_cluster
):
    shards = TokenShards(spark, str(tmp_path / "tokens 100% [a]"))
    shards.write(odd, tokenizer_file(), end_id=2, shard_tokens=200)
    actual = collect_rows(shards.documents().orderBy("start"))
    doc_ids, texts = zip(*edge_case_rows())
    token_stream = [token for *_, tokens in actual for token in tokens]

    expected = zip(doc_ids, reference_token_ids([text or "" for text in texts]))
    assert_same_rows([(row[0], row[3]) for row in actual], expected)
    assert [row[0] for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[1] for row in actual] == np.cumsum([0, *(row[2] for row in actual)])[
        :-1
    ].tolist()
    counts = {token: token_stream.count(token) for token in (2, 278, 49_999)}
    assert dict(collect_rows(shards.count([*counts]))) == counts
    assert (
        sorted(collect_rows(shards.tokens(5, 700)))
        == list(enumerate(token_stream))[5:700]
    )
    eos_positions = [
        (start + count - 1, doc_id, count - 1) for doc_id, start, count, _ in actual
    ]
    assert sorted(collect_rows(shards.locate(2))) == eos_positions


def test_write_accepts_empty_table_and_rejects_existing_output(
    spark, nothing, tmp_path
):
    shards = TokenShards(spark, str(tmp_path)).write(
        nothing, tokenizer_file(), end_id=2
    )
    assert shards.documents().count() == 0
    with pytest.raises(FileExistsError):
        shards.write(nothing, tokenizer_file(), end_id=2)


def test_sample_corpus_round_trip(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_column_mapping(sample_dir, "documents", "doc_id", "text").items())
    )
    tokens = [np.array(doc_tokens, "<u4") for doc_tokens in reference_token_ids(texts)]
    offsets = np.cumsum([0, *map(len, tokens)]).tolist()
    expected = zip(doc_ids, offsets, map(len, tokens), map(zlib.crc32, tokens))
    assert sorted(collect_rows(token_index(spark, sample_dir))) == list(expected)
