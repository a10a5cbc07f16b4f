"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000).

Each word has a fixed sparse index vector of random signs. Its word vector is the sum of the index
vectors of its context words across the corpus, so words used in similar contexts get similar
vectors. Words are hashed into a fixed number of rows, which bounds the table size regardless of
vocabulary size. The sums are integers, so they do not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.tasks import SLICE_ROWS, pickle_module_by_value

pickle_module_by_value(__name__)

# Case and punctuation are strong quality signals, so keep case and treat punctuation runs as words.
_WORD = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class RandomIndex:
    """Learns a ``rows`` by ``dimensions`` embedding table, using ``window`` words on each side."""

    rows: int = 1 << 16
    dimensions: int = 64
    signs: int = 4
    window: int = 2
    seed: int = 0

    @property
    def n_features(self) -> int:
        return 3 * self.dimensions

    def word_rows(self, text: Column) -> Column:
        """Hash each word of a text to its row index in the embedding table."""
        words = F.regexp_extract_all(text, F.lit(_WORD), 0)
        return F.transform(words, lambda word: F.pmod(F.hash(word), self.rows))

    def learn(self, docs: DataFrame, text: Column) -> np.ndarray:
        """Learn mean-centred unit vectors from ``docs``. Unseen words get the zero vector."""
        dim_cols = [f"d{i}" for i in range(self.dimensions)]
        schema = ", ".join(f"{name} bigint" for name in ("word", *dim_cols))
        totals = (
            docs.select(self.word_rows(text))
            .mapInArrow(lambda batches: self._context_sums(batches, dim_cols), schema)
            .groupBy("word")
            .agg(
                F.array(*(F.sum(name).cast("float") for name in dim_cols)).alias("sums")
            )
            .toArrow()
            .sort_by("word")
        )
        vectors = np.zeros((self.rows, self.dimensions), np.float32)
        if len(totals):
            sums = totals["sums"].combine_chunks().flatten().to_numpy()
            normalised = _l2_normalise(sums.reshape(-1, self.dimensions))
            vectors[totals["word"].to_numpy()] = _l2_normalise(
                normalised - normalised.mean(axis=0)
            )
        return vectors

    def _context_sums(
        self, batches: Iterator[pa.RecordBatch], dim_cols: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial context sums for the words in one partition."""
        rng = np.random.RandomState(self.seed)
        nonzero_dims = rng.randint(
            self.dimensions, size=(self.signs, self.rows), dtype=np.int32
        )
        sums = np.zeros(self.rows * self.dimensions, np.int64)
        for word_ids, context_ids in self._neighbours(batches):
            row_offsets = word_ids * self.dimensions
            for i, dims in enumerate(nonzero_dims):
                np.add.at(sums, row_offsets + dims[context_ids], (-1) ** i)
        sums = sums.reshape(self.rows, -1)
        seen_ids = np.flatnonzero(sums.any(axis=1))
        for word_ids in np.array_split(seen_ids, 1 + len(seen_ids) // _WORD_BATCH_SIZE):
            yield pa.record_batch([word_ids, *sums[word_ids].T], ["word", *dim_cols])

    def _neighbours(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for offset in range(0, len(batch), SLICE_ROWS):
                docs = batch.column(0).slice(offset, SLICE_ROWS)
                word_ids = docs.flatten().to_numpy()
                doc_indices = docs.value_parent_indices().to_numpy()
                for distance in range(1, self.window + 1):
                    same_doc = doc_indices[distance:] == doc_indices[:-distance]
                    left = word_ids[:-distance][same_doc]
                    right = word_ids[distance:][same_doc]
                    yield from ((left, right), (right, left))


def pool_word_vectors(vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into their mean, standard deviation and RMS lag-2 difference.

    The last is small for keyword stuffing, with or without punctuation between the repeats. A text
    without words returns zeros.
    """
    sums = total, sum_sq, sum_sq_diff = np.zeros((3, vectors.shape[1]))
    for offset in range(0, len(word_ids), _WORD_BATCH_SIZE):
        with_overlap = vectors.take(
            word_ids[offset : offset + _WORD_BATCH_SIZE + 2], axis=0
        )
        batch = with_overlap[:_WORD_BATCH_SIZE]
        diffs = with_overlap[2:] - with_overlap[:-2]
        total += batch.sum(axis=0)
        sum_sq += np.einsum("ij,ij->j", batch, batch)
        sum_sq_diff += np.einsum("ij,ij->j", diffs, diffs)
    mean, mean_sq, mean_sq_diff = sums / max(len(word_ids), 1)
    return np.concatenate(
        [mean, np.sqrt(np.maximum(mean_sq - mean**2, 0)), np.sqrt(mean_sq_diff)]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
