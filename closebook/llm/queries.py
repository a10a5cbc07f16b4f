"""Reports that run the corpus operators on a data directory with default settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). Each report returns one row per
document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import warc
from closebook.llm.decontamination import find_leaks
from closebook.llm.expressions import concat_distinct, text_or_empty
from closebook.llm.html_extraction import extract_main_text
from closebook.llm.license_scan import scan_licenses
from closebook.llm.quality_classifier import fit_quality_model, score_quality
from closebook.llm.quality_rules import evaluate_quality
from closebook.llm.secret_scan import scan_secrets
from closebook.llm.simhash import near_duplicates
from closebook.llm.tokenizer import Tokenizer
from closebook.runtime import create_scratch_dir
from closebook.sources.dataset import Dataset

BASE_SECRET_KINDS = ("assign", "access", "hex")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents with benchmark items, verbatim or with altered numbers, names or units."""
    dataset = Dataset(spark, sf_dir)
    return find_leaks(dataset.table("documents"), dataset.table("benchmark"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to temporary WARC archives, make them seekable, and return record metadata."""
    scratch_dir = create_scratch_dir(spark, "archives")
    warc.write_pages(
        Dataset(spark, sf_dir).table("pages"), f"{scratch_dir}/streams", quickly=True
    )
    index = warc.normalise_archives(
        spark, f"{scratch_dir}/streams", f"{scratch_dir}/members"
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return warc.read_pages(index).select(*columns)


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences. The base columns cover only the three pinned phrases."""
    base_detections = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(Dataset(spark, sf_dir).table("documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).cast("long").alias("first_word"),
        F.array_max(base_detections["start"]).cast("long").alias("last_word"),
        concat_distinct(base_detections["label"]).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main counts and quality rule results for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(Dataset(spark, sf_dir).table("documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(Dataset(spark, sf_dir).table("pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model and score each document, holding out 20% of labels for evaluation."""
    dataset = Dataset(spark, sf_dir)
    docs = dataset.table("documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_quality_model(docs, dataset.table("labels").where(~held_out))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end`` and identify the likely live ones.

    The base columns cover only assignments, access keys and hexadecimal strings.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_span(finding: Column) -> Column:
        return F.concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def format_spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, format_span), ",")

    return scan_secrets(Dataset(spark, sf_dir).table("documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_SECRET_KINDS),
        F.sha2(format_spans(filter_findings("kind", *BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "unclear")
        ),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = Dataset(spark, sf_dir).table("documents")
    tokenized = docs.select(
        "doc_id", Tokenizer(spark).round_trip(text_or_empty()).alias("trip")
    )
    token_ids = F.col("trip.ids")
    return tokenized.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicates(Dataset(spark, sf_dir).table("documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
