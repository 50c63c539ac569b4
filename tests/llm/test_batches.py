"""Results must not depend on Spark's batch boundaries."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from pulselake.llm.bottom_k import JaccardSimilarity
from pulselake.llm.segments import cut_segments
from pulselake.llm.substring_dedup import FMIndexSearch
from pulselake.llm.suffix_dedup import SuffixArraySearch
from pulselake.llm.support.batches import Texts, WordSpans, rebatch_by_size, map_batches
from pulselake.llm.text_features import text_features
from pulselake.llm.tokens import chunk_bounds
from tests.llm.corpora import odd_docs, words_of

TEXTS = [doc.text for doc in odd_docs()]


@pytest.mark.parametrize(
    "function",
    [
        JaccardSimilarity().sketches,
        text_features,
        chunk_bounds,
        partial(cut_segments, search=SuffixArraySearch(400), anchor_length=134),
        partial(cut_segments, search=FMIndexSearch(50), anchor_length=17),
    ],
)
@pytest.mark.parametrize("rows", [slice(1, 3), slice(5, 16), slice(18, None)])
def test_sliced_batch_matches_unsliced_batch(function, rows):
    sliced = function(Texts(pa.array(TEXTS)[rows]))
    unsliced = function(Texts(pa.array(TEXTS[rows], pa.string())))
    assert sliced.tolist() == unsliced.tolist()


def test_word_ids_and_hashes_map_one_to_one_to_words():
    words = WordSpans(Texts(pa.array(TEXTS)))
    expected = [word for text in TEXTS for word in words_of(text)]
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in TEXTS]
    for word_keys in (words.numbers(), words.hashes):
        assert (
            len(set(zip(expected, word_keys, strict=True)))
            == len(set(expected))
            == len(set(word_keys))
        )


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_rebatching_does_not_split_groups(batch_rows):
    table = pa.table(
        {"group": [1, 1, 2, 2, 2, 2, 2, 3, 4, 4], "text": ["123456789"] * 10}
    )
    batches = rebatch_by_size(table.to_batches(batch_rows), 30, unsplit="group")
    assert [batch["group"].to_pylist() for batch in batches] == [
        [1, 1, 2, 2, 2, 2, 2],
        [3, 4, 4],
    ]


def test_arrow_uses_system_allocator_in_workers(spark):
    def get_allocator_names(batches):
        return (
            pa.record_batch({"name": [pa.default_memory_pool().backend_name]})
            for _ in batches
        )

    assert (
        map_batches(spark.range(1, numPartitions=1), get_allocator_names, "name string")
        .first()
        .name
        == "system"
    )
