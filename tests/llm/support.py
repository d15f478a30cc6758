"""Helpers for building small test corpora. All texts, chat turns and credentials are synthetic."""

import random
import re

from zonelake.llm.corpus import DOCUMENTS_SCHEMA
from zonelake.sources.frames import create_small_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# The operators' intermediate and output column names, used to test collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "leader",
    "digest",
    "counts",
    "tokens",
    "kept",
    "class_id",
    "n_words",
    "length",
    "_word",
    "_bits",
    "a.b",
)


def generate_prose(seed, n_words, vocabulary=5000):
    """Generate reproducible text from random words, with one sentence per line."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouéü"
    ]

    def generate_word():
        word_id = rng.randrange(vocabulary)
        return (
            syllables[word_id % len(syllables)] + syllables[word_id // len(syllables)]
        )

    words = [generate_word() + (".\n" if i % 25 == 24 else " ") for i in range(n_words)]
    return "".join(words).rstrip(" .\n") + "."


# Intentional edge cases: null, blank, irregular whitespace, non-ASCII, no whitespace and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two \t words\r\n",
    "a b  c 　d e\x0bf\x0cg\x1ch \x85i",
    "😀 naïve 𝒳 日本語 İ\x00z",
    "x" * 30_000,
    generate_prose("long", 60_000),
]


def table(spark, rows, schema):
    return create_small_df(spark, rows, spark.createDataFrame([], schema).schema)


def corpus(spark, texts, ids=None):
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "site", text and len(text) or None)
        for doc_id, text in zip(ids, texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
