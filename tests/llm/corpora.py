"""Small synthetic corpora, including edge-case documents."""

import random
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def to_arrow_table(docs: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([Doc(*doc)._asdict() for doc in docs], SCHEMA)


def make_corpus_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(docs))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def random_text(seed: int, num_words: int, per_line: int = 30) -> str:
    """Generate ``num_words`` random words, split into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    separators = [
        ".\n" if i % per_line == 0 else ". " if i % 10 == 0 else " "
        for i in range(1, num_words)
    ]
    return "".join(map(str.__add__, words, [*separators, ""]))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def odd_docs() -> list[Doc]:
    passage = random_text(1, 120)
    long_text = random_text(2, 40_000)
    return [
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\n\x0b\x0c\r "),
        Doc(None, None, None, None),
        Doc(None, f"{random_text(3, 60)} {passage}", None, None),
        Doc(None, f"{random_text(4, 70)} end"),
        Doc(None, f"start {random_text(4, 70)}"),
        Doc(4, "one"),
        Doc(5, "ONE"),
        Doc(6, f"{passage} {random_text(5, 80)}"),
        Doc(7, f"{random_text(6, 80)}\n\n{passage.replace(' ', '  ')}\n"),
        Doc(8, random_text(7, 90)),
        Doc(8, random_text(7, 90)),
        Doc(9, random_text(8, 90)),
        Doc(9, random_text(8, 90) + " with a tied id"),
        Doc(9, random_text(9, 90), "de"),
        Doc(10, long_text),
        Doc(11, f"{random_text(10, 20)} {long_text[-900:]}"),
        Doc(12, "ha " * 700),
        Doc(13, "x" * 30_000),
        Doc(14, "École ÉCOLE İ ΟΔΟΣ e\u0301 😀\x00 \x1c a\xa0b\u2003 c <|endoftext|>"),
        Doc(16, "it's 12,5 ##|<>\nsame\nsame\n \n "),
        Doc(-(2**63), random_text(11, 100)),
        Doc(2**63 - 2, random_text(11, 100).upper().replace("É", "é")),
        Doc(15, apply_random_edits(random_text(11, 100), 0, 1)),
    ]
