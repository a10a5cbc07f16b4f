"""CSV I/O for exports with a declared schema and for price files with per-file headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.columns import evaluate_once
from closebook.functions.temporal import parse_tick_time
from closebook.functions.text import csv_fields, parse_number, unquote
from closebook.operators.joins import lookup_join
from closebook.runtime import prepare_for_reuse

PRICE_FIELDS = ("timestamp", "ticker", "price", "daily_return")

# Standard CSV: escape quotes by doubling them and preserve whitespace in fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the rows that a single task has to read.
_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class CsvExport:
    """CSV files with headers, partitioned by asset class. String columns must not be null."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite the export.

        Within each asset class, rows are sorted by ``order`` when files are read in name order.
        """
        columns = StructType.fromDDL(self.schema).fieldNames()
        df = df.select(*columns, F.col("type").alias("asset_class"))
        if order:
            df = df.orderBy("asset_class", *order)
        # Cast timestamps to strings so that fractional seconds are written only when nonzero.
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
        df = df.withColumns(
            {name: F.col(name).cast("string") for name in timestamp_cols}
        )
        writer = df.write.mode("overwrite").partitionBy("asset_class")
        writer.options(
            **_CSV_OPTIONS,
            partitionOverwriteMode="static",
            maxRecordsPerFile=_ROWS_PER_FILE,
        ).csv(self.path)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, asset_class string")
        df = reader.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(
            self.path
        )
        return df.drop("asset_class").fillna("")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` and ``line`` columns.

    Large files are split and read in parallel.
    """
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    # Lines within a block are read in order, so offsetting by prior blocks' counts avoids a sort.
    lines = prepare_for_reuse(lines)
    block_key = ["file_name", "block"]
    line_count = F.count("*").alias("size")
    first_id = F.min("read_order").alias("first")
    n_prior = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("size")
    offset = (n_prior + 1 - F.col("first")).alias("shift")
    offsets = (
        lines.groupBy(*block_key).agg(line_count, first_id).select(*block_key, offset)
    )
    line_no = (F.col("read_order") + F.col("shift")).alias("line_no")
    return lookup_join(lines, prepare_for_reuse(offsets), block_key).select(
        "file_name", line_no, "line"
    )


def get_latest_records(lines: DataFrame) -> DataFrame:
    """Return the :func:`parse_price_lines` records with the latest timestamp across all files.

    Each record contains its date as text, so the second pass parses only lines with that date.
    """
    max_ts = F.lit(
        parse_price_lines(lines).agg(F.max("timestamp").cast("string")).first()[0]
    )
    prefilter = (F.col("line_no") == 1) | F.col("line").contains(
        F.substring_index(max_ts, " ", 1)
    )
    records = parse_price_lines(lines.where(prefilter))
    return records.where(F.col("timestamp") == max_ts.cast("timestamp_ntz"))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line using the column order in its file's header.

    ``is_record`` is true if a line has a ticker, a valid timestamp and no more fields than the
    header. Invalid lines are kept with null fields. Missing or non-finite numbers become null.
    """
    columns = F.transform(csv_fields("line"), unquote)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.size(columns).alias("width"),
        *(
            F.array_position(columns, name).cast("int").alias(f"{name}_at")
            for name in PRICE_FIELDS
        ),
    )

    def get_field(name: str) -> Column:
        return unquote(F.get("fields", F.col(f"{name}_at") - 1))

    is_well_formed = (F.size("fields") <= F.col("width")) & (get_field("ticker") != "")
    is_record = F.col("timestamp").isNotNull()
    return (
        lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .join(prepare_for_reuse(headers), "file_name", "left")
        .withColumn("fields", evaluate_once(csv_fields("line")))
        .withColumn(
            "timestamp",
            evaluate_once(
                F.when(is_well_formed, parse_tick_time(get_field("timestamp")))
            ),
        )
        .select(
            "file_name",
            "line_no",
            is_record.alias("is_record"),
            "timestamp",
            F.when(is_record, get_field("ticker")).alias("ticker"),
            F.when(is_record, parse_number(get_field("price"))).alias("price"),
            F.when(is_record, parse_number(get_field("daily_return"))).alias(
                "daily_return"
            ),
        )
    )
