"""Impute a repository's language from its topics.

Each tag votes for the language it most often co-occurs with, weighted by how specific it is to that language.
The model has one row per tag, so scoring is a plain join with no fan-out and no collect to the driver.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    zeroifnull,
)

from pulselake.functions.times import time_literal
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.session import materialize
from pulselake.sources.inputs import OBSERVATIONS
from pulselake.sources.schemas import UNKNOWN_LANGUAGE

# Votes are scaled to integers, so sums don't depend on row order and identical tags give identical predictions.
_VOTE_SCALE = 1_000_000


def get_repo_labels(observations: DataFrame) -> DataFrame:
    """Return each repository's ``known_language`` (null if never reported) and first-seen time."""
    return (
        filter_not_null(observations, "repo_id", "_insert_time")
        .groupBy("repo_id")
        .agg(
            F.max(nullif("language", lit(UNKNOWN_LANGUAGE))).alias("known_language"),
            F.min("_insert_time").alias("first_seen"),
        )
    )


def get_repo_tags(observations: DataFrame) -> DataFrame:
    """Return the distinct (repository, topic) pairs across all observations."""
    tags = filter_not_null(observations, "repo_id", "_insert_time").select(
        "repo_id", explode("topics").alias("tag")
    )
    return filter_not_null(tags, "tag").distinct()


def fit_votes(train_df: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each tag's most frequent ``language`` and a ``vote`` weighted by its squared, smoothed share."""
    counts = (
        tags.join(train_df, "repo_id")
        .groupBy("tag", col("known_language").alias("language"))
        .agg(count("*").alias("repos"))
    )
    top_languages = latest_by_key(counts, ["tag"], ["repos"], tag_repos=F.sum("repos"))
    share = col("repos") / (col("tag_repos") + 1)
    return top_languages.select(
        "tag", "language", ceil(share * share * _VOTE_SCALE).alias("vote")
    )


def most_common_language(train_df: DataFrame) -> Column:
    counts = train_df.groupBy("known_language").agg(count("*").alias("repos"))
    return counts.agg(
        F.max(struct("repos", "known_language"))["known_language"]
    ).scalar()


def suggest_languages(
    repos: DataFrame, tags: DataFrame, votes: DataFrame, fallback: Column
) -> DataFrame:
    """Add ``tag_cnt`` and ``predicted_language``: the top-voted language, or ``fallback`` if there are no votes."""
    vote_totals = (
        tags.join(repos, "repo_id", "left_semi")
        .join(votes, "tag", "left")
        .groupBy("repo_id", "language")
        .agg(F.sum("vote").alias("votes"), count("*").alias("tags"))
    )
    predictions = latest_by_key(
        vote_totals, ["repo_id"], ["votes", "language"], tag_cnt=F.sum("tags")
    )
    return repos.join(predictions, "repo_id", "left").select(
        "repo_id",
        zeroifnull("tag_cnt").cast("int").alias("tag_cnt"),
        "known_language",
        coalesce("language", fallback).alias("predicted_language"),
    )


def language_imputation(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 6, 1)
) -> DataFrame:
    """Train on labelled repositories first seen before ``train_before``, and predict a language for all others.

    Repositories whose language is Unknown get an imputed value. Newer ones with a ``known_language`` form a holdout
    set for measuring accuracy.
    """
    observations = OBSERVATIONS.read(spark, data_dir)
    repos = materialize(get_repo_labels(observations))
    tags = materialize(get_repo_tags(observations))
    is_training = col("known_language").isNotNull() & (
        col("first_seen") < time_literal(train_before)
    )
    train_df = repos.filter(is_training)
    votes = materialize(fit_votes(train_df, tags))
    return suggest_languages(
        repos.filter(~is_training), tags, votes, most_common_language(train_df)
    )
