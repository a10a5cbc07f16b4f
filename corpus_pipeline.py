"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask, encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

``DATA`` contains the ``documents`` and ``benchmark`` tables. Each stage consumes the full output
of the previous one. All stages but the last preserve their input columns, regardless of name, and
every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from closebook.llm.decontamination import drop_contaminated
from closebook.llm.quality_rules import drop_low_quality
from closebook.llm.secret_scan import mask_secrets
from closebook.llm.simhash import drop_near_duplicates
from closebook.llm.tokenizer import Tokenizer, encode_documents
from closebook.runtime import build_session, create_scratch_dir, scratch_scope
from closebook.sources.dataset import Dataset
from closebook.sources.files import StoragePath


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group, keeping a single copy of the row with the lowest ID."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, except for example values shared by many sources. No rows are dropped."""
    return mask_secrets(docs)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per row. Null or empty text has no IDs."""
    return encode_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each output is written as Parquet under ``out`` (scratch space by default) and read back.
    Stages with complete output there are skipped, so an interrupted run resumes where it stopped.
    """
    output_dir = StoragePath(spark, out or create_scratch_dir(spark, "corpus"))
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not (stage_dir / "_SUCCESS").exists():
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    stage_dir.path, mode="overwrite"
                )
        docs = spark.read.parquet(stage_dir.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out", help="folder for each stage's result; the tokens are the last"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.out)


if __name__ == "__main__":
    main()
