import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm import sketches
from closebook.llm.quality_rules import drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    prose,
)
from tests.support import assert_rows_equal, create_df


def reference_quality_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngram_starts = defaultdict(list)
    for start in range(len(words) - 7):
        ngram_starts[tuple(words[start : start + 8])].append(start)
    repeated_positions = {
        start + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_quality_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "# ", "\r\n", "é\t"]
    noisy_texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 7)]
    borderline_texts = [
        f"{prose(1, 15)} {prose(2, filler_length)} {prose(1, 15)}"
        for filler_length in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        *borderline_texts,
        "a " * 8,
        "a " * 9,
        prose(3, 40_000) * 2,
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual_df = evaluate_quality(documents(spark, texts)).select(
        "doc_id", *count_columns, "base_failed"
    )
    assert_rows_equal(
        actual_df,
        [(i, *reference_quality_counts(text)) for i, text in enumerate(texts)],
    )


def test_per_group_thresholds_drop_only_low_quality_documents(spark):
    def make_table_text(seed):
        return prose(seed).replace(" ", " | ")

    repetitive_text = " ".join(word for word in prose(0).split() for _ in range(4))
    clean_rows = [
        *make_document_rows(map(prose, range(1200))),
        *make_document_rows(map(make_table_text, range(300)), 2000, source="tables"),
        *make_document_rows([prose(-1)], 3000, lang=None, source=None),
    ]
    low_quality_rows = [
        *make_document_rows(
            [make_table_text(0), prose(0).upper(), repetitive_text], 4000
        ),
        *make_document_rows([make_table_text(1)] * 2000, 5000),
        *make_document_rows(
            [make_table_text(2), prose(2).upper()], 8000, lang="xx", source="tiny"
        ),
    ]
    assert_rows_equal(
        drop_low_quality(
            create_df(spark, clean_rows + low_quality_rows, DOCUMENTS_SCHEMA)
        ),
        clean_rows,
    )


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    samples = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    df = create_df(
        spark, [(i % 7, float(x)) for i, x in enumerate(samples)], "part int, x double"
    )
    merged_df = sketches.merge(sketches.build_sketches(df, ["part"], F.col("x")), [])
    assert_rows_equal(merged_df, sketches.build_sketches(df, [], F.col("x")))
    estimates = sketches.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, top=1.0
    ).first()
    exact_quantiles = np.quantile(samples, [0.1, 0.5, 1.0], method="inverted_cdf")
    assert list(estimates) == pytest.approx(
        [len(samples), *exact_quantiles], rel=sketches.RELATIVE_ERROR
    )
