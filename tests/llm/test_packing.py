"""Tests that packed sequences contain exactly the token IDs produced by the tokenizer."""

import os
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm.corpus import read_tokenizer_file
from hazeline.llm.packing import (
    _load_byte_level_tokenizer,
    _WordEncoder,
    pack_sequences,
)
from tests.compare import values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, prose

TOKENIZER = Tokenizer.from_buffer(read_tokenizer_file("byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True
ENCODER = _WordEncoder(
    _load_byte_level_tokenizer(read_tokenizer_file("byte_bpe_50k.json"))
)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "a",
    "s",
    "ll",
    "'",
    ".",
    "7",
    "é",
    "語",
    "<|endoftext|>",
]


def encode_text(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_encoder_matches_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(text) for text in texts
    ]


def test_many_rare_words_do_not_flush_cache(monkeypatch):
    def make_words(numbers: range) -> pa.Array:
        digit_to_letter = str.maketrans("0123456789", "etaoinshrd")
        return pa.array(
            ["".join(f" {number}" for number in numbers).translate(digit_to_letter)]
        )

    encoder = _WordEncoder(ENCODER._tokenizer)
    cached_words = make_words(range(1000))
    miss_counts = []
    expected, _ = encoder.encode(cached_words)
    encoder.encode(make_words(range(1000, 701_000)))
    original_learn = encoder._learn
    monkeypatch.setattr(
        encoder,
        "_learn",
        lambda words: miss_counts.append(len(words)) or original_learn(words),
    )
    assert encoder.encode(cached_words)[0].tolist() == expected.tolist()
    assert sum(miss_counts) < 600


def test_cache_slot_collisions_and_overflow_preserve_token_ids(monkeypatch):
    monkeypatch.setattr("hazeline.llm.packing._SLOT_BITS", 3)
    encoder = _WordEncoder(ENCODER._tokenizer)
    for text in (
        char * size + suffix
        for char in "a\0語"
        for size in range(30)
        for suffix in ("", "", "b", "c", "c")
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text)


def test_each_token_is_packed_into_one_power_of_two_length_sequence(spark):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array([*encode_text(text), 1], "<u4")
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            chunk = ids[start : start + length].tobytes()
            expected[
                doc_id,
                start,
                length,
                zlib.crc32(chunk),
                len(ids),
                length.bit_length() - 1,
                chunk,
            ] += 1
            start += length
    actual = pack_sequences(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert Counter((*row[:5], row.bucket, bytes(row.ids)) for row in actual) == expected
    assert len({row.sequence_id for row in actual}) == len(actual)


def test_sequence_lengths_follow_binary_decomposition_of_token_count(spark):
    packed_df = pack_sequences(
        make_documents_df(spark, [(1, " a" * 20), (2, " a" * 7)]), max_length=8
    )
    assert values(packed_df, "doc_id", "start", "length") == [
        (1, 0, 8),
        (1, 8, 8),
        (1, 16, 4),
        (1, 20, 1),
        (2, 0, 8),
    ]


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, prose(doc_id)) for doc_id in range(40)]
    )
    baseline, repartitioned = (
        values(pack_sequences(docs_df.repartition(n)), "doc_id", "start", "sequence_id")
        for n in (1, 4)
    )
    assert baseline == repartitioned


def test_tokenizer_is_loaded_once_per_worker(spark, tmp_path, monkeypatch):
    def spy_word_encoder(tokenizer):
        (
            tmp_path
            / f"{os.getpid()}.{vars(tokenizer).setdefault('mark', uuid.uuid4().hex)}"
        ).touch()
        return _WordEncoder(tokenizer)

    monkeypatch.setattr("hazeline.llm.packing._WordEncoder", spy_word_encoder)
    docs_df = spark.range(48, numPartitions=48).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    assert pack_sequences(docs_df).count() == 48
    assert set(
        Counter(marker_file.stem for marker_file in tmp_path.iterdir()).values()
    ) == {1}


def test_invalid_utf8_bytes_are_packed_as_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'6F6E6520FF74776F20C3' AS STRING) AS text"
    )
    packed_bytes = b"".join(
        row.ids for row in pack_sequences(docs_df).orderBy("start").collect()
    )
    assert np.frombuffer(packed_bytes, "<u4").tolist() == [
        *encode_text("one \ufffdtwo \ufffd"),
        1,
    ]


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_documents_df(spark, [])).isEmpty()


def test_rejects_invalid_max_length_and_tokenizer(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(make_documents_df(spark, []), max_length=1000)
    with pytest.raises(ValueError, match="byte-level"):
        _load_byte_level_tokenizer(read_tokenizer_file("word_bpe_49k.json"))
