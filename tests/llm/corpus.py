"""Helpers for building small synthetic test corpora."""

import random

import duckdb

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\x00\x1f\x7f",
    "İ K É ß 😀🫠 a b c\x85d ﻿▁ é",
    "again " * 30,
    "x" * 70_000,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def prose(seed, n_words=120):
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_document_rows(texts, first_id=0, lang="en", source="web"):
    return [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in enumerate(texts, first_id)
    ]


def documents(spark, texts):
    """Create a DataFrame with one document per text and IDs starting at 0."""
    return create_df(spark, make_document_rows(texts), DOCUMENTS_SCHEMA)


def collect_sorted_by_id(df):
    """Collect the rows and sort them by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def run_corpus_sql(data_dir, query):
    """Run a DuckDB query on the documents and pages tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).fetchall()
