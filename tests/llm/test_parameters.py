"""Parameters that would fail inside a task or silently drop a corpus are rejected before any processing starts."""

import pytest

from pulselake.llm.line_dedup import remove_repeated_chunks
from pulselake.llm.packing import PackingConfig
from pulselake.llm.quality_ranker import quantile_cutoff
from tests.llm.corpora import make_corpus_df


@pytest.mark.parametrize("name", ["capacity", "sentence_step", "block_bytes"])
def test_packing_requires_positive_sizes(name):
    with pytest.raises(ValueError, match=name):
        PackingConfig(**{name: 0})


@pytest.mark.parametrize("name", ["end_id", "sentence_penalty", "mid_sentence_penalty"])
def test_packing_rejects_negative_id_or_penalty(name):
    PackingConfig(**{name: 0})
    with pytest.raises(ValueError, match=name):
        PackingConfig(**{name: -1})


@pytest.mark.parametrize("name", ["mean_lines", "window", "min_lines"])
def test_line_dedup_requires_positive_sizes(spark, name):
    with pytest.raises(ValueError, match=name):
        remove_repeated_chunks(make_corpus_df(spark, [(1, "text")]), **{name: 0})


@pytest.mark.parametrize("share", [-0.1, 20, float("nan")])
def test_drop_fraction_must_be_between_zero_and_one(spark, share):
    with pytest.raises(ValueError, match="drop_share"):
        quantile_cutoff(spark.range(3).selectExpr("double(id) AS strength"), share)
