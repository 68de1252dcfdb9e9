"""Tests that sampled segmentations follow the lattice distribution and decode to the original text."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hazeline.llm.corpus import read_tokenizer_file
from hazeline.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from hazeline.llm.queries import sampled_segmentations
from tests.compare import values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, prose

MODEL = PieceModel()
PROCESSOR = SentencePieceProcessor(
    model_proto=read_tokenizer_file("piece_bpe_32k.model")
)


def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
    prefixes = (
        (end, PROCESSOR.piece_to_id(text[:end])) for end in range(1, len(text) + 1)
    )
    return (
        [
            (piece_id, *rest)
            for end, piece_id in prefixes
            if piece_id
            for rest in enumerate_segmentations(text[end:])
        ]
        if text
        else [()]
    )


def test_segmentations_are_sampled_in_proportion_to_their_weights():
    model = PieceModel(alpha=0.1)
    num_samples = 100_000
    paths = enumerate_segmentations("▁there▁é.")
    weights = np.exp([model.log_weights[list(path)].sum() for path in paths])
    seeds = np.random.default_rng(0).integers(2**62, size=num_samples)
    observed = Counter(
        map(
            tuple, model.sample(pa.array(["there é."] * num_samples), seeds).to_pylist()
        )
    )
    expected = num_samples * weights / weights.sum()
    assert set(observed) == set(paths)
    assert (
        np.abs([observed[path] for path in paths] - expected)
        < 5 * np.sqrt(expected) + 2
    ).all()


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁a\n\r語😀<s>"), min_size=1))
def test_any_text_round_trips_through_both_decoders(texts):
    ids = MODEL.sample(pa.array(texts), np.arange(len(texts)))
    assert MODEL.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [
        PROCESSOR.decode(piece_ids) if piece_ids else ""
        for piece_ids in ids.to_pylist()
    ] == texts


def test_sampling_is_seeded_only_by_doc_id_and_epoch(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, prose(doc_id % 10)) for doc_id in range(20)]
    )
    baseline, repartitioned, next_epoch = (
        values(
            sample_pieces(docs_df.repartition(num_partitions), MODEL, epoch),
            "doc_id",
            "piece_ids",
        )
        for num_partitions, epoch in ((1, 0), (5, 0), (1, 1))
    )
    assert baseline == repartitioned
    assert len({tuple(ids) for _, ids in baseline + next_epoch}) == 40


def test_edge_case_rows_round_trip(spark):
    rows = [*EDGE_CASE_ROWS, (9, "a" * 20_000)]
    decoded_df = sample_pieces(make_documents_df(spark, rows), MODEL).withColumn(
        "text", decode_pieces("piece_ids", MODEL)
    )
    assert Counter(values(decoded_df, "doc_id", "text", "lossless")) == Counter(
        (doc_id, text or "", True) for doc_id, text in rows
    )


def test_sample_corpus_is_encoded_losslessly(spark, sample_dir):
    assert set(values(sampled_segmentations(spark, sample_dir), "lossless")) == {True}


def test_empty_input_returns_no_pieces(spark):
    assert sample_pieces(make_documents_df(spark, []), MODEL).isEmpty()
