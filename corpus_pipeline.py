"""Filter, deduplicate and pack a raw corpus into training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with the same columns, and update
``n_chars`` when they modify the text. The first stage drops null, empty and short texts, and the second drops duplicate
rows. A stage that still receives such rows, or null or duplicate ids, handles them as documented by its operator. Extra
columns pass through unchanged regardless of their names, and empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from pulselake.files import Folder
from pulselake.llm.exact_dedup import drop_exact_duplicates
from pulselake.llm.near_dedup import drop_near_duplicates
from pulselake.llm.packing import pack_documents
from pulselake.llm.quality_rules import apply_quality_rules
from pulselake.llm.substring_dedup import remove_seen_passages
from pulselake.llm.support.frames import (
    restore_input_columns,
    read_documents,
    stash_input_columns,
)
from pulselake.session import build_session, get_shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip per-source boilerplate from the rest."""
    evaluated_df = apply_quality_rules(_select_operator_input(docs, "source"))
    return _replace_text(docs, evaluated_df.filter("kept"), "clean_text")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the highest id per text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents left with no words."""
    return _replace_text(
        docs,
        remove_seen_passages(_select_operator_input(docs)).filter("not emptied"),
        "kept_text",
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each segment with its token ids and their checksum."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory.

    Each intermediate table is deleted once the next one is written, so only the final output remains.
    """
    staging_dir = Folder(spark, f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}")
    docs = read_documents(spark, sf_dir)
    previous_name = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir.path}/{name}")
        if previous_name:
            staging_dir.remove(previous_name)
        docs = spark.read.parquet(f"{staging_dir.path}/{name}")
        previous_name = name
    return docs


def _select_operator_input(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns and stash the rest so its output cannot overwrite them."""
    return stash_input_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", *extra_cols)}
    )


def _replace_text(docs: DataFrame, result_df: DataFrame, text_col: str) -> DataFrame:
    return restore_input_columns(result_df, text=text_col, n_chars=length(text_col)).to(
        docs.schema.toNullable()
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
