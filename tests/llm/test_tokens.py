"""Test byte-pair encoding and sequence packing, using the tokenizers library as the reference."""

import json
import os
from collections import Counter
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulselake.llm import bpe, tokens
from pulselake.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from pulselake.llm.queries import sequence_packing
from pulselake.llm.support.batches import Texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus_df, id_order, odd_docs, random_text

FRAGMENTS = [
    *" \t\n\x1c\x85\xa0\u2003\u3000.,!?'sİΣé\u0301\u0338=12",
    "the",
    "'ll",
    "aaaa",
    "<|endoftext|>",
    "<|",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), min_size=1
)


def tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path()))


@pytest.fixture(scope="module", params=[tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.BytePairCodec, Tokenizer]:
    tokenizer_json = tokenizer_path(request.param).read_text(encoding="utf-8")
    return bpe.BytePairCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TRICKY_TEXTS)
def test_codec_matches_reference_tokenizer(both, texts):
    codec, tokenizer = both
    ids = codec.encode_texts(Texts(pa.array(texts))).by_text()
    assert ids.to_pylist() == [reference_token_ids(tokenizer, text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in ids.to_pylist()
    ]


def test_chunk_cache_eviction_does_not_affect_encoding(both, monkeypatch):
    codec, tokenizer = both
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    for text in [random_text(seed % 3, 100) for seed in range(9)]:
        assert codec.encode_texts(
            Texts(pa.array([text]))
        ).ids.tolist() == reference_token_ids(tokenizer, text)


def test_rejects_context_dependent_tokenizer():
    config = json.loads(tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="across words"):
        tokens.library_encoder(json.dumps(config))


def test_encodes_and_decodes_edge_case_rows(spark, library):
    expected = [
        (
            *doc,
            ids := reference_token_ids(library, doc.text),
            library.decode(ids, False),
        )
        for doc in odd_docs()
    ]
    assert_same_rows(bpe.encode_and_decode(make_corpus_df(spark, odd_docs())), expected)


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    decoded_df = bpe.decode(
        bpe.encode(make_corpus_df(spark, odd_docs()), path), path
    ).select("doc_id", "decoded_text")
    assert_same_rows(decoded_df, [(doc.doc_id, doc.text or "") for doc in odd_docs()])


def test_decoding_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "token_ids array<int>"
    )
    assert [row.decoded_text for row in bpe.decode(df).collect()] == ["", "", '! "']


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(cuts):
        windows = list(pairwise(cuts))
        fits = all(end - start <= 10 for start, end in windows)
        return (
            sum(
                10 - end + start + penalties[positions.index(end)]
                for start, end in windows
            )
            if fits
            else np.inf
        )

    candidates = [
        [0, *inner, positions[-1]]
        for n in range(len(steps))
        for inner in combinations(positions[1:-1], n)
    ]
    optimal_cuts = find_optimal_cuts(positions, penalties, 10)
    assert optimal_cuts in candidates
    assert compute_cost(optimal_cuts) == min(map(compute_cost, candidates))


def test_sequences_contain_every_token_once_in_order(spark, library):
    config = PackingConfig(capacity=200, block_bytes=2000)
    packed_df = pack_documents(make_corpus_df(spark, odd_docs()), config)
    segments, documents = packed_df.orderBy("sequence_id", "offset").collect(), []
    for segment in segments:
        documents += [] if segment.start else [(segment.doc_id, segment.doc_tokens, [])]
        doc_id, _, token_ids = documents[-1]
        assert (segment.doc_id, segment.start, 4 * segment.length) == (
            doc_id,
            len(token_ids),
            len(segment.ids),
        )
        token_ids.extend(np.frombuffer(segment.ids, "<u4").tolist())
    assert_same_rows(
        documents,
        [
            (doc.doc_id, len(ids := [*reference_token_ids(library, doc.text), 2]), ids)
            for doc in odd_docs()
        ],
    )
    assert [doc[0] for doc in documents] == sorted(
        (doc.doc_id for doc in odd_docs()), key=id_order
    )

    sequences = []
    for sequence_id, group in groupby(segments, lambda segment: segment.sequence_id):
        offsets, lengths, ids = zip(
            *((segment.offset, segment.length, segment.ids) for segment in group),
            strict=True,
        )
        assert list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
        assert sum(lengths) <= 200
        sequences.append((sequence_id, b"".join(ids).ljust(800, b"\0"), list(lengths)))
    assert_same_rows(build_padded_sequences(packed_df, 200), sequences)
    assert_same_rows(
        pack_documents(make_corpus_df(spark, odd_docs()[::-1]).repartition(3), config),
        segments,
    )


def test_packing_does_not_split_typical_sentences(spark, library):
    segments = pack_documents(
        make_corpus_df(spark, [(n, random_text(n, 500)) for n in range(20)]),
        PackingConfig(capacity=512),
    ).collect()
    assert {np.frombuffer(segment.ids, "<u4")[-1] for segment in segments} == {
        2,
        library.token_to_id(".</w>"),
    }


def test_heavily_duplicated_row_is_spread_across_packing_lanes(spark):
    packed_df = pack_documents(
        make_corpus_df(spark, [(7, random_text(0, 10))] * 4000).repartition(8),
        PackingConfig(block_bytes=20_000),
    )
    docs_per_lane = Counter(
        segment.sequence_id >> 32 for segment in packed_df.filter("start = 0").collect()
    )
    assert docs_per_lane.total() == 4000
    assert max(docs_per_lane.values()) <= 2000


def test_sample_corpus_has_low_padding_overhead(spark, sample_dir):
    packed_df = sequence_packing(spark, sample_dir)
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", "count(distinct sequence_id)"
    ).first()
    assert num_tokens > 0.985 * 4096 * num_sequences
