"""Apply one corpus operator to a Parquet table of documents, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulselake.llm import bpe
from pulselake.llm.exact_dedup import drop_exact_duplicates
from pulselake.llm.line_dedup import remove_repeated_chunks
from pulselake.llm.near_dedup import drop_near_duplicates
from pulselake.llm.packing import pack_documents, build_padded_sequences
from pulselake.llm.quality_ranker import (
    Ranker,
    find_best_drop_fraction,
    preferences_from_labels,
    quantile_cutoff,
)
from pulselake.llm.quality_rules import apply_quality_rules
from pulselake.llm.sharding import write_shards
from pulselake.llm.substring_dedup import remove_seen_passages
from pulselake.llm.suffix_dedup import remove_repeated_bytes
from pulselake.llm.support.frames import checkpoint_rows
from pulselake.session import build_session


def _filter_by_quality_score(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    labels_df = docs.sparkSession.read.parquet(options.labels)
    scored_docs = Ranker.fit(docs, preferences_from_labels(labels_df)).rate(docs)
    scores_df = checkpoint_rows(scored_docs.select("doc_id", "strength"))
    drop_fraction = (
        find_best_drop_fraction(scores_df, labels_df)
        if options.drop_share is None
        else options.drop_share
    )
    return scored_docs.filter(
        col("strength") > quantile_cutoff(scores_df, drop_fraction)
    )


OPERATORS = {
    "rules": lambda docs, _: apply_quality_rules(docs),
    "classify": _filter_by_quality_score,
    "exact-dedup": lambda docs, _: drop_exact_duplicates(docs),
    "near-dedup": lambda docs, _: drop_near_duplicates(docs),
    "line-dedup": lambda docs, _: remove_repeated_chunks(docs),
    "suffix-dedup": lambda docs, _: remove_repeated_bytes(docs),
    "substring-dedup": lambda docs, _: remove_seen_passages(docs),
    "encode": lambda docs, options: bpe.encode(docs, options.tokenizer),
    "decode": lambda docs, options: bpe.decode(docs, options.tokenizer),
    "pack": lambda docs, options: build_padded_sequences(
        pack_documents(docs, tokenizer_path=options.tokenizer)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulselake.llm", description=__doc__)
    parser.add_argument("operator", choices=[*OPERATORS, "shard"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True, help="a new folder")
    parser.add_argument(
        "--tokenizer",
        help="a tokenizer's JSON file (default: word_bpe_49k.json in $TOKENIZER_DIR)",
    )
    parser.add_argument(
        "--labels", help="classify: a table of doc_id and quality, 0 or 1"
    )
    parser.add_argument(
        "--drop-share",
        type=float,
        help="classify: the share to drop (default: learned from labels)",
    )
    parser.add_argument(
        "--weights", type=float, nargs="+", help="shard: one weight per shard"
    )
    options = parser.parse_args(argv)
    for operator, required_option in (("classify", "labels"), ("shard", "weights")):
        if options.operator == operator and not getattr(options, required_option):
            parser.error(f"{operator} needs --{required_option}")

    docs = (SparkSession.getActiveSession() or build_session()).read.parquet(
        options.input
    )
    if options.operator == "shard":
        write_shards(docs, options.weights, options.output)
    else:
        OPERATORS[options.operator](docs, options).write.parquet(options.output)


if __name__ == "__main__":
    main()
