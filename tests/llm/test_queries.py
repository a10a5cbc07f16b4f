"""Tests for the reports and the pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import html
import os
import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from closebook.llm import queries, queries_sql
from closebook.llm.dom import parse
from closebook.llm.network import Network
from closebook.llm.piece_model import PieceModel
from closebook.llm.templates import WindowHasher
from closebook.llm.tokenizer import MODEL_FILE
from closebook.llm.warc_files import normalise_file
from closebook.llm.word_vectors import RandomIndex
from closebook.llm.wrappers import main_texts
from closebook.runtime import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    make_document_rows,
    prose,
    run_corpus_sql,
)
from tests.support import assert_rows_equal, get_final_plan, to_arrow

PAGE_REPORTS = [queries.archived_pages, queries.page_texts]
DOCUMENT_REPORTS = [
    queries.benchmark_leaks,
    queries.license_labels,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.secret_spans,
    queries.token_digests,
    queries.near_duplicate_groups,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row digest identity fingerprint kept n_words findings score ids host tree sha1".split()

BENCHMARK_ITEM = prose("item", 30)
# The password is a dummy value for testing.
TEXT_WITH_SECRET = f"{prose(101)} password=made-up-42 {prose(102)}"
CLEAN_TEXTS = [prose(seed) for seed in range(40)] + [prose("long", 30_000)]
DIRTY_TEXTS = [
    *EDGE_CASE_TEXTS,
    CLEAN_TEXTS[0].lower(),
    prose(100).replace(" ", " | "),
    f"{prose(103)} {BENCHMARK_ITEM}",
]
EDGE_CASE_DOCUMENTS = [
    *make_document_rows([*CLEAN_TEXTS, TEXT_WITH_SECRET, *DIRTY_TEXTS]),
    *make_document_rows(CLEAN_TEXTS[:2]),
    (None, None, None, None, None),
    (None, prose("unnamed"), None, None, None),
]
EDGE_CASE_PAGES = [
    (None, None, None),
    *[(i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2,
]


def write_corpus(folder, documents, pages, benchmark_items, labels):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "pages": (pages, PAGES_SCHEMA),
        "benchmark": (benchmark_items, "item_id bigint, text string"),
        "labels": (labels, "doc_id bigint, quality int"),
    }
    extra_columns_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    for name, (rows, schema) in tables.items():
        arrow_table = to_arrow(
            [(*row, *CONFLICTING_COLUMNS) for row in rows], schema + extra_columns_ddl
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    edge_case_tables = (
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_PAGES,
        [(0, BENCHMARK_ITEM), (None, None)],
        [(1, 1), (2, None), (None, 0)],
    )
    return {
        "sample": f"{data_root}/sf0.01",
        "odd": write_corpus(tmp_path_factory.mktemp("odd"), *edge_case_tables),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), [], [], [], []),
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    """Run each job on each dataset concurrently, since a single job leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            (job, name): pool.submit(
                lambda job, folder: job(spark, folder).toPandas(), job, folder
            )
            for job in (*DOCUMENT_REPORTS, *PAGE_REPORTS, corpus_pipeline.run)
            for name, folder in folders.items()
        }
        yield lambda job, name="sample": futures[job, name].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample(folders):
    return lambda name: pd.read_parquet(f"{folders['sample']}/{name}.parquet")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


@pytest.mark.parametrize("report", DOCUMENT_REPORTS + PAGE_REPORTS)
def test_report_has_one_row_per_input_row(result, report):
    assert len(result(report, "odd")) == len(
        EDGE_CASE_PAGES if report in PAGE_REPORTS else EDGE_CASE_DOCUMENTS
    )
    assert result(report, "empty").empty
    assert (
        list(result(report, "empty"))
        == list(result(report, "odd"))
        == list(result(report))
    )


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=["archived pages", "quality verdicts"],
)
def test_report_matches_reference_sql(spark, folders, report, statement):
    assert_rows_equal(
        report(spark, folders["sample"]), run_corpus_sql(folders["sample"], statement)
    )


def test_flags_exactly_the_documents_containing_benchmark_items(result, sample):
    benchmark_items = [" ".join(text.split()) for text in sample("benchmark").text]
    docs_pdf = result(queries.benchmark_leaks).merge(sample("documents"))
    contains_item = [
        any(item in " ".join(text.split()) for item in benchmark_items)
        for text in docs_pdf.text
    ]
    assert list(docs_pdf.contaminated) == contains_item and any(contains_item)


def test_quality_rules_and_classifier_agree_with_labels(result, sample):
    verdicts_pdf = (
        result(queries.quality_verdicts)
        .merge(sample("labels"))
        .query("not base_failed")
    )
    assert (verdicts_pdf.kept == verdicts_pdf.quality).mean() > 0.99
    scores_pdf = (
        result(queries.quality_scores).merge(sample("labels")).query("held_out")
    )
    assert (scores_pdf.predicted == scores_pdf.quality).mean() > 0.97


def test_page_texts_extracts_article_blocks(result, sample):
    for page in result(queries.page_texts).merge(sample("pages")).itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in article.split("<p>"))
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        assert page.text == "\n\n".join(filter(None, texts)) and page.n_chars == len(
            page.text
        )


def test_digests_and_base_columns_match_source_text(result, sample, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reports = (queries.token_digests, queries.license_labels, queries.secret_spans)
    docs_pdf = sample("documents").join(
        [result(report).set_index("doc_id") for report in reports]
    )
    for doc in docs_pdf.itertuples():
        token_ids = library.encode(doc.text)
        assert doc.ids_sha256 == sha256(",".join(map(str, token_ids)))
        assert doc.decoded_sha256 == sha256(library.decode(token_ids))
        assert ("mit" in doc.base_labels) == ("under the MIT License" in doc.text)
        assert doc.base_sha256 == sha256(doc.spans) and doc.n_access == doc.text.count(
            "AKIA"
        )


@pytest.mark.parametrize("report", [queries.license_labels, queries.token_digests])
def test_row_wise_reports_do_not_shuffle(spark, folders, report):
    assert "Exchange" not in get_final_plan(report(spark, folders["odd"]))


def test_pipeline_outputs_each_clean_text_once(result, library):
    redacted_text = TEXT_WITH_SECRET.replace("made-up-42", "[SECRET]")
    texts = [
        library.decode([*map(int, token_ids)])
        for token_ids in result(corpus_pipeline.run, "odd").ids
    ]
    assert sorted(texts) == sorted([*CLEAN_TEXTS, redacted_text, prose("unnamed")])
    assert result(corpus_pipeline.run, "empty").empty


def test_pipeline_output_is_consistent_with_operator_reports(result):
    retained_ids = set(result(corpus_pipeline.run).doc_id)
    eligible_ids = set(result(queries.quality_verdicts).query("kept").doc_id)
    eligible_ids -= set(result(queries.benchmark_leaks).query("contaminated").doc_id)
    groups_pdf = result(queries.near_duplicate_groups)
    assert (
        eligible_ids & set(groups_pdf.query("doc_id == component_id").doc_id)
        <= retained_ids
        < eligible_ids
    )
    assert groups_pdf[groups_pdf.doc_id.isin(retained_ids)].fingerprint.is_unique


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns_on_edge_case_rows(spark, folders, name, stage):
    docs_df = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    output_df = materialize(stage(spark, docs_df, folders["odd"]))
    assert output_df.dtypes == docs_df.dtypes and output_df.count() > len(CLEAN_TEXTS)
    assert output_df.exceptAll(docs_df).count() == (1 if name == "secret_scan" else 0)


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, folders, tmp_path
):
    docs_df = spark.read.parquet(f"{folders['odd']}/documents.parquet").where(
        "doc_id = 5"
    )
    for name, _ in corpus_pipeline.STAGES:
        docs_df.write.parquet(f"{tmp_path}/{name}")
    (tmp_path / "tokenization" / "_SUCCESS").unlink()
    token_rows = corpus_pipeline.run(spark, folders["odd"], str(tmp_path)).collect()
    assert [(row.doc_id, row.n_tokens > 0) for row in token_rows] == [(5, True)]


def test_executor_helpers_unpickle_without_package_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['closebook'] = None; pickle.load(sys.stdin.buffer)"
    helpers = [
        Network,
        PieceModel,
        RandomIndex,
        WindowHasher,
        main_texts,
        normalise_file,
        parse,
    ]
    command = [sys.executable, "-c", unpickle_script]
    subprocess.run(command, input=cloudpickle.dumps(helpers), cwd=tmp_path, check=True)
