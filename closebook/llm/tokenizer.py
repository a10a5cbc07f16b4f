"""SentencePiece encoding and decoding of text columns. Neither needs a shuffle."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.expressions import text_or_empty
from closebook.llm.piece_model import PieceModel
from closebook.llm.tasks import map_texts, map_values, cache_per_worker

MODEL_FILE = "piece_bpe_32k.model"


class Tokenizer:
    """Column functions for a SentencePiece model. The model file is read on the driver.

    The path defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        if not model_path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Pass the path of a model file, or set TOKENIZER_DIR.")
        model_bytes = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        ).read_bytes()
        self.vocabulary_size = len(PieceModel(model_bytes).pieces)
        self._get_model = cache_per_worker(spark, PieceModel, model_bytes)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        get_model = self._get_model
        non_null_text = F.coalesce(text, F.lit(""))
        return map_texts(non_null_text, lambda: get_model().encode, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids. Nulls decode to empty text; an out-of-vocabulary id fails the job."""
        get_model = self._get_model

        def make_decoder():
            model = get_model()

            def decode(row: pa.ListScalar) -> str:
                return (
                    model.decode(row.values.drop_null().to_numpy())
                    if row.is_valid
                    else ""
                )

            return decode

        return map_values(ids, make_decoder, "string")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text, returning a struct of the token ``ids`` and ``decoded`` text.

        Unlike chaining :meth:`encode` and :meth:`decode`, this uses one Python worker per task.
        """
        get_model = self._get_model

        def make_round_trip_func():
            model = get_model()

            def encode_and_decode(value: str) -> dict:
                ids = model.encode(value)
                return {"ids": ids, "decoded": model.decode(ids)}

            return encode_and_decode

        non_null_text = F.coalesce(text, F.lit(""))
        return map_texts(
            non_null_text,
            make_round_trip_func,
            "struct<ids: array<int>, decoded: string>",
        )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and ``n_tokens`` for each."""
    encoded = docs.select("doc_id", tokenizer.encode(text_or_empty()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))
