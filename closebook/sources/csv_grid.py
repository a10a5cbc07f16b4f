"""CSV I/O for one square matrix per asset class, with tickers as row and column labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.operators.matrix import pivot_to_arrays
from closebook.runtime import materialize, create_empty_df
from closebook.sources.files import StoragePath

_ROW_SCHEMA = "type string, ticker string, position bigint, values array<double>"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n]++)++'
_LABEL_PATTERN = r'^(?:"[^"]*+")++|^[^,]*+'


@dataclass(frozen=True)
class CsvGrid:
    """A CSV matrix per asset class, in one file up to ``cells_per_file`` (default: 2,000 tickers).

    Larger matrices are split by row into files partitioned by ``first_row``, each with a header.
    Lines are built as strings because a schema with a column per ticker is too wide for Spark.
    """

    spark: SparkSession
    path: str
    cells_per_file: int = 4_000_000

    def write(self, df: DataFrame, labels: DataFrame) -> None:
        """Overwrite the export with rows of ``type``, ``ticker`` and a ``values`` array.

        ``labels`` maps each ticker to its 1-based ``position`` on both axes.
        """
        position = F.col("position")
        width = F.size("values")
        rows_per_file = F.greatest(F.floor(self.cells_per_file / width), F.lit(1))
        fields = F.array_join(F.col("values").cast("array<string>"), ",", "")
        records = lookup_join(df, labels, ["type", "ticker"]).select(
            "type",
            (position - (position - 1) % rows_per_file).alias("first_row"),
            position,
            F.concat_ws(",", _quote_field(F.col("ticker")), fields).alias("line"),
        )
        column_labels = pivot_to_arrays(
            labels, labels, [], _quote_field(F.col("ticker"))
        )
        headers = materialize(column_labels).select(
            "type",
            F.explode(F.sequence(F.lit(1), width, rows_per_file)).alias("first_row"),
            F.lit(0).alias("position"),
            F.concat_ws(",", F.lit("ticker"), fields).alias("line"),
        )
        partition_cols = ["type", "first_row"]
        lines = records.unionByName(headers).repartition(*partition_cols)
        writer = (
            lines.sortWithinPartitions(*partition_cols, position).drop("position").write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_cols).text(self.path)
        StoragePath(self.spark, self.path).change_endings("*/*/part-*.txt", ".csv")

    def read(self) -> DataFrame:
        """Read ``type``, ``ticker``, ``position`` and ``values``. Empty cells become null."""
        if StoragePath(self.spark, self.path).child_names() == ["_SUCCESS"]:
            return create_empty_df(self.spark, _ROW_SCHEMA)
        reader = self.spark.read.schema("value string, type string, first_row bigint")
        lines = F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 0)
        label = F.regexp_extract("line", _LABEL_PATTERN, 0)
        cells = F.split(F.substr("line", F.length(label) + 2), ",")
        return (
            reader.text(self.path, wholetext=True)
            .select("type", "first_row", F.posexplode(lines).alias("line_no", "line"))
            .where(F.col("line_no") > 0)
            .select(
                F.ifnull("type", F.lit("")).alias("type"),
                _unquote_field(label).alias("ticker"),
                (F.col("first_row") + F.col("line_no") - 1).alias("position"),
                cells.try_cast("array<double>").alias("values"),
            )
        )


def _quote_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A[^",\s]+\z'), text).otherwise(quoted)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
