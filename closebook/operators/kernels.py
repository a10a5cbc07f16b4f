"""NumPy kernels that run inside Spark tasks on size-bounded chunks of data."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTS = ("n_shared", "squares_a", "squares_b", "products")
# Each mean is stored as a value from the series plus an offset, to avoid losing precision.
MEANS = ("base_a", "base_b", "offset_a", "offset_b")

# Recompute a sum of squares if cancellation leaves less than this fraction of its raw value.
_CANCELLATION_THRESHOLD = 1e-4
# Pruning keeps pairs within this tolerance of a threshold; Spark then makes the exact comparison.
_TOLERANCE = 1e-8
# Tiles are processed in strips of about this many cells, to avoid copying a whole tile.
_STRIP_CELLS = 1 << 17
# Maximum number of pairs whose statistics a task holds in memory at once.
_STRIP_PAIRS = 1 << 16
# Approximate number of candidate pairs per output batch, regardless of bucket size.
_BATCH_PAIRS = 10_000
# Prior weight, in number of returns, for shrinking a window's mean towards the series mean.
_PRIOR_RETURNS = 4


class PairFilter(NamedTuple):
    """Criteria for keeping a pair. Self-pairs and undefined correlations are always excluded.

    ``strongest`` lets a tile keep only the top k pairs for each series on side A.
    ``forest_places`` lets it keep only its local maximum spanning forest, using correlations rounded
    to that many decimals. This is safe because a cycle in a tile is also a cycle in the full graph.
    """

    min_shared: int
    min_correlation: float = -1.0
    strongest: int | None = None
    forest_places: int | None = None


class WindowTest(NamedTuple):
    """Thresholds for a pair in a sliding window of ``length`` timestamps with stride ``step``.

    The pair's correlation over the window and its context must also reach ``min_around``. If that
    range covers all of either series, no other data can change it, so it must reach ``min_whole``.
    """

    length: int
    step: int
    min_shared: int
    min_cosine: float
    min_around: float
    min_whole: float

    @property
    def reach(self) -> int:
        """The number of timestamps in a window plus one window length of context on each side."""
        return 3 * self.length

    @property
    def depth(self) -> int:
        """The number of windows that contain each timestamp."""
        return self.length // self.step

    def least_shared(self, span):
        """Return the overlap several windows reach, given ``min_shared`` timestamps in ``span``."""
        return 0.8 * self.min_shared * self.length / (span + self.length)


class LshParams(NamedTuple):
    """Random-projection LSH settings: sign bits per key and number of hash tables."""

    bits: int = 0
    tables: int = 1

    def keys(self, values: np.ndarray, seed: int) -> np.ndarray:
        """Return each row's key in each hash table."""
        shape = values.shape[1], self.tables, self.bits
        hyperplanes = (
            np.random.default_rng(seed).standard_normal(shape).astype(np.float32)
        )
        keys = np.empty((len(values), self.tables), np.int32)
        for table_idx in range(self.tables):
            keys[:, table_idx] = (values @ hyperplanes[:, table_idx] > 0) @ (
                1 << np.arange(self.bits)
            )
        return keys


def split_tile_into_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split a tile into sub-tiles that share its values, each covering one strip of side A."""
    tile = pa.Table.from_batches(batches).combine_chunks()
    strip_size = _STRIP_PAIRS // max(np.count_nonzero(tile["is_b"]), 1)
    for indices in _split_into_strips(np.flatnonzero(tile["is_a"]), strip_size):
        is_a = pa.array(np.isin(np.arange(len(tile)), indices))
        yield tile.drop_columns("is_a").append_column("is_a", is_a)


def tile_moments(tile: pa.Table, wanted: PairFilter | None) -> pa.Table:
    """Compute ``MOMENTS`` and ``MEANS`` for a tile's pairs of series over shared timestamps."""
    values = tile.combine_chunks()["values"].chunk(0)
    matrix = values.flatten().to_numpy().reshape(len(tile), -1).T
    order = pc.sort_indices(tile["ticker"]).to_numpy()
    tile = tile.drop_columns("values").take(order)

    side_a = np.flatnonzero(tile["is_a"])
    side_b = np.flatnonzero(tile["is_b"])
    moments = _masked_moments(matrix, order[side_a], order[side_b])
    keep = (moments[0] > 0) | (tile["period"][0].as_py() == 0)
    if np.isin(side_a, side_b).all():
        keep &= side_b - side_a[:, None] >= (1 if wanted else 0)
    if wanted:
        is_whole = tile["is_whole"].to_numpy()
        is_final = is_whole[side_a, None] | is_whole[side_b]
        keep &= ~is_final | _pair_filter_mask(
            moments, is_final & keep, wanted, side_a, side_b
        )

    rows, cols = np.nonzero(keep)
    keys_a = tile.select(["type", "ticker"]).take(side_a[rows])
    arrays = [
        *keys_a.columns,
        tile["ticker"].take(side_b[cols]),
        *(moment[keep] for moment in moments),
    ]
    return pa.table(arrays, names=["type", "ticker_a", "ticker_b", *MOMENTS, *MEANS])


def _masked_moments(
    matrix: np.ndarray, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    """Compute pairwise moments of the columns in ``a`` and ``b`` using six matrix products."""
    base = np.zeros(matrix.shape[1])
    used_cols = np.union1d(a, b)
    base[used_cols] = np.nan_to_num(
        [_min_magnitude_value(matrix[:, col]) for col in used_cols]
    )
    count, sum_a, raw_a, sum_b, raw_b, raw_products = sums = np.zeros(
        (6, len(a), len(b))
    )
    for strip in _split_into_strips(matrix, _STRIP_CELLS // len(base)):
        (mask_a, x), (mask_b, y) = (
            _mask_and_shift(strip[:, side], base[side]) for side in (a, b)
        )
        operands = (
            (mask_a, mask_b),
            (x, mask_b),
            (x * x, mask_b),
            (mask_a, y),
            (mask_a, y * y),
            (x, y),
        )
        for total, (left, right) in zip(sums, operands):
            total += left.T @ right
    offset_a = sum_a / np.maximum(count, 1)
    offset_b = sum_b / np.maximum(count, 1)
    squares_a = raw_a - sum_a * offset_a
    squares_b = raw_b - sum_b * offset_b
    products = raw_products - sum_a * offset_b
    bases = np.meshgrid(base[a], base[b], indexing="ij")
    moments = [count, squares_a, squares_b, products, *bases, offset_a, offset_b]

    lost_precision = (squares_a < _CANCELLATION_THRESHOLD * raw_a) | (
        squares_b < _CANCELLATION_THRESHOLD * raw_b
    )
    for row in np.flatnonzero(lost_precision.any(axis=1)):
        for cols in _split_into_strips(
            np.flatnonzero(lost_precision[row]), _STRIP_CELLS // len(matrix)
        ):
            recomputed = _two_pass_moments(matrix[:, [a[row]]], matrix[:, b[cols]])
            for moment, exact in zip(moments, recomputed):
                moment[row, cols] = exact
    return moments


def _split_into_strips(rows: np.ndarray, size: int) -> list[np.ndarray]:
    size = max(size, 1)
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _min_magnitude_value(values: np.ndarray) -> float:
    observed = values[~np.isnan(values)]
    return observed[np.abs(observed).argmin()] if len(observed) else 0.0


def _mask_and_shift(
    values: np.ndarray, base: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 0/1 validity mask and ``values - base``, with missing values set to 0."""
    mask = ~np.isnan(values)
    return mask.astype(float), np.where(mask, values - base, 0.0)


def _two_pass_moments(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Compute moments of one column against several. A constant's sum of squares is exactly 0."""
    shared = ~np.isnan(a) & ~np.isnan(b)
    count = shared.sum(axis=0)
    stacked = np.where(shared, np.stack(np.broadcast_arrays(a, b)), np.nan)
    base = np.nanmin(stacked, axis=1, keepdims=True)
    offset = np.nanmean(stacked - base, axis=1, keepdims=True)
    x, y = np.nan_to_num(stacked - base - offset)
    sums = [(x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)]
    return [count, *sums, *base[:, 0], *offset[:, 0]]


def _pair_filter_mask(
    moments: list[np.ndarray],
    is_final: np.ndarray,
    wanted: PairFilter,
    side_a: np.ndarray,
    side_b: np.ndarray,
) -> np.ndarray:
    count, squares_a, squares_b, products, *_ = moments
    keep = is_final & (count >= wanted.min_shared) & (squares_a > 0) & (squares_b > 0)
    correlation = products / np.sqrt(np.where(keep, squares_a * squares_b, np.inf))
    keep &= correlation >= wanted.min_correlation - _TOLERANCE
    if wanted.strongest and keep.shape[1] > wanted.strongest:
        abs_correlation = np.where(keep, np.abs(correlation), -1.0)
        cutoff = np.partition(abs_correlation, -wanted.strongest, axis=1)[
            :, [-wanted.strongest]
        ]
        keep &= abs_correlation >= cutoff - _TOLERANCE
    if wanted.forest_places is not None and keep.any():
        rows, cols = np.nonzero(keep)
        endpoints = np.sort([side_a[rows], side_b[cols]], axis=0)
        cost = -correlation[keep].round(wanted.forest_places)
        names = ["type", "source", "target", "cost", "row", "col"]
        edges = pa.table(
            [np.zeros_like(rows), *endpoints, cost, rows, cols], names=names
        )
        forest = local_spanning_forest(edges, ["cost", "source", "target"])
        keep[:] = False
        keep[forest["row"].to_numpy(), forest["col"].to_numpy()] = True
    return keep


def hash_windows(
    batches: Iterable[pa.RecordBatch], test: WindowTest, hashing: LshParams
) -> Iterator[pa.RecordBatch]:
    """Add each window's LSH bucket per hash table as ``scopes``, and pack its values as ``shape``.

    ``shape`` holds one float16 per position, centred and scaled to [-1, 1], with NaN for missing
    values. ``is_whole`` is true if it contains every return of its series.
    """
    for batch in filter(len, batches):
        values = batch["values"].flatten().to_numpy().reshape(len(batch), test.reach)
        mask = ~np.isnan(values)
        prior = _PRIOR_RETURNS * batch["mean"].to_numpy()
        weight = mask[:, : test.length].sum(axis=1) + _PRIOR_RETURNS
        shrunk_mean = (np.nansum(values[:, : test.length], axis=1) + prior) / weight
        vectors = (values - shrunk_mean[:, None]).astype(np.float32)
        vectors /= np.maximum(np.nanmax(np.abs(vectors), axis=1, keepdims=True), 1e-30)
        keys = hashing.keys(np.nan_to_num(vectors[:, : test.length]), seed=0)
        bucket_ids = _to_list_array(keys + (np.arange(hashing.tables) << hashing.bits))
        packed = pa.array([vector.tobytes() for vector in vectors.astype(np.float16)])
        is_whole = pa.array(mask.sum(axis=1) == batch["n_returns"].to_numpy())
        metadata = batch.drop_columns(["n_returns", "mean", "values"])
        metadata = metadata.append_column("is_whole", is_whole)
        yield metadata.append_column("scopes", bucket_ids).append_column(
            "shape", packed
        )


def find_tile_candidates(
    tile: pa.Table, test: WindowTest, hashing: LshParams, strip_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's pairs that share an LSH bucket, overlap enough and pass the window test.

    The tile is hashed into buckets here, and each is compared ``strip_size`` series at a time.
    """
    tile = tile.combine_chunks()
    packed = tile["shape"].chunk(0).cast(pa.binary(2 * test.reach)).buffers()[1]
    vectors = np.frombuffer(packed, np.float16, len(tile) * test.reach).reshape(
        len(tile), -1
    )
    mask = ~np.isnan(vectors[:, : test.length])
    values = np.nan_to_num(vectors[:, : test.length].astype(np.float32), copy=False)
    keys = hashing.keys(values, seed=1 + tile["scope"][0].as_py())
    first, last, is_a, is_b = (
        tile[name].to_numpy() for name in ("first", "last", "is_a", "is_b")
    )
    min_correlation = np.where(
        tile["is_whole"].to_numpy(), test.min_whole, test.min_around
    )

    def filter_pairs(
        table_idx: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        rows, cols = np.nonzero(
            _meets_cosine_threshold(values[a], mask[a], values[b], mask[b], test)
        )
        is_unique_pair = ~is_b[a[rows]] | (a[rows] < b[cols])
        for pairs in _split_into_strips(
            np.column_stack([a[rows], b[cols]])[is_unique_pair], strip_size
        ):
            a, b = pairs.T
            span = np.minimum(last[a], last[b]) - np.maximum(first[a], first[b]) + 1
            n_shared = (mask[a] & mask[b]).sum(axis=1)
            keep = (span >= test.min_shared) & (
                n_shared >= test.least_shared(np.maximum(span, 0))
            )
            keep &= (keys[a, :table_idx] != keys[b, :table_idx]).all(axis=1)
            threshold = np.maximum(min_correlation[a], min_correlation[b])
            keep[keep] = _meets_correlation_threshold(
                vectors[a[keep]], vectors[b[keep]], threshold[keep]
            )
            if keep.any():
                tickers = [tile["ticker"].take(side[keep]) for side in (a, b)]
                names = ["type", "ticker_a", "ticker_b"]
                yield from pa.table(
                    [tile["type"].take(a[keep]), *tickers], names=names
                ).to_batches()

    candidates = (
        batch
        for args in _iter_cell_strip_pairs(keys, is_a, is_b, strip_size)
        for batch in filter_pairs(*args)
    )
    for chunk in _chunk_batches(candidates, _BATCH_PAIRS):
        yield from chunk.combine_chunks().to_batches()


def _iter_cell_strip_pairs(
    keys: np.ndarray, is_a: np.ndarray, is_b: np.ndarray, strip_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the pairs of A and B strips per hash table and bucket, skipping symmetric duplicates."""
    for table_idx, table_keys in enumerate(keys.T):
        order = table_keys.argsort(kind="stable")
        for bucket in np.split(order, np.flatnonzero(np.diff(table_keys[order])) + 1):
            strip_pairs = product(
                _split_into_strips(bucket[is_a[bucket]], strip_size),
                _split_into_strips(bucket[is_b[bucket]], strip_size),
            )
            yield from (
                (table_idx, a, b)
                for a, b in strip_pairs
                if not is_b[a[0]] or a[0] < b[-1]
            )


def _meets_cosine_threshold(
    x: np.ndarray,
    mask_x: np.ndarray,
    y: np.ndarray,
    mask_y: np.ndarray,
    test: WindowTest,
) -> np.ndarray:
    """Test the cosine similarity of all row pairs of ``x`` and ``y`` over shared positions."""
    norms = ((x * x) @ mask_y.astype(x.dtype).T) * (mask_x.astype(y.dtype) @ (y * y).T)
    return x @ y.T > test.min_cosine * np.sqrt(norms, out=norms)


def _meets_correlation_threshold(
    x: np.ndarray, y: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Test the correlation of corresponding rows of ``x`` and ``y`` over shared positions."""
    shared = ~np.isnan(x) & ~np.isnan(y)
    stacked = np.where(shared, [x, y], 0).astype(np.float32)
    x, y = shared * (
        stacked - stacked.sum(axis=2, keepdims=True) / shared.sum(axis=1, keepdims=True)
    )
    return (x * y).sum(axis=1) > threshold * np.sqrt(
        (x * x).sum(axis=1) * (y * y).sum(axis=1)
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def local_spanning_forest(edges: pa.Table, order: Sequence[str]) -> pa.Table:
    """Return the edges of the minimum spanning forest, each with the ``root`` node of its tree."""
    edges = edges.sort_by([(name, "ascending") for name in order])
    endpoints = pa.chunked_array(
        edges["source"].chunks + edges["target"].chunks
    ).combine_chunks()
    type_ids = edges["type"].combine_chunks().dictionary_encode().indices.to_numpy()
    node_keys = (
        np.tile(type_ids.astype(int), 2) * len(endpoints)
        + endpoints.dictionary_encode().indices.to_numpy()
    )
    _, first_seen, node_ids = np.unique(
        node_keys, return_index=True, return_inverse=True
    )
    source, target = np.split(node_ids, 2)

    nodes = root = np.arange(len(first_seen))
    active = np.arange(len(edges))
    in_forest = np.zeros(len(edges), dtype=bool)
    while len(active := active[root[source[active]] != root[target[active]]]):
        min_edge = np.full(len(nodes), len(edges))
        np.minimum.at(min_edge, root[source[active]], active)
        np.minimum.at(min_edge, root[target[active]], active)
        components = np.flatnonzero(min_edge < len(edges))
        selected = min_edge[components]
        in_forest[selected] = True
        parent = nodes.copy()
        parent[components] = (
            root[source[selected]] + root[target[selected]] - components
        )
        parent = np.where(parent[parent] == nodes, np.minimum(nodes, parent), parent)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        root = parent[root]
    return edges.append_column("root", endpoints.take(first_seen[root[source]])).filter(
        in_forest
    )


def thin_edges(
    batches: Iterable[pa.RecordBatch], order: Sequence[str], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Reduce an edge stream to its minimum spanning forest, buffering only that and one chunk.

    When the forest reaches ``chunk_edges`` edges, it is flushed and a new one is started.
    """
    forest_batches = []
    for chunk in _chunk_batches(batches, min(chunk_edges, _STRIP_PAIRS)):
        edges = pa.Table.from_batches([*forest_batches, *chunk.to_batches()])
        forest_batches = (
            local_spanning_forest(edges, order).drop_columns("root").to_batches()
        )
        if sum(map(len, forest_batches)) >= chunk_edges:
            yield from forest_batches
            forest_batches = []
    yield from forest_batches


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    pending, n_pending = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        n_pending += len(batch)
        if n_pending >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, n_pending = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def project_rows(
    batches: Iterable[pa.RecordBatch], vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace each sparse row's ``slots`` and ``values`` with its ``projections`` on ``vectors``."""
    for batch in filter(len, batches):
        row_indices, slots, values = _unpack_sparse_rows(batch)
        projections = [
            np.bincount(row_indices, values * vector[slots]) for vector in vectors.T
        ]
        metadata = batch.drop_columns(["slots", "values"])
        yield metadata.append_column(
            "projections", _to_list_array(np.column_stack(projections))
        )


def sum_weighted_rows(
    batches: Iterable[pa.RecordBatch],
    vectors: np.ndarray,
    weight_fn: Callable[[np.ndarray], np.ndarray],
    output_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's sparse rows per vector, weighting each by ``weight_fn(projection)``."""
    sums = np.zeros(vectors.shape[::-1])
    for batch in filter(len, batches):
        row_indices, slots, values = _unpack_sparse_rows(batch)
        for total, vector in zip(sums, np.ascontiguousarray(vectors.T)):
            weights = weight_fn(np.bincount(row_indices, values * vector[slots]))
            total += np.bincount(slots, values * weights[row_indices], len(total))
    nonzero_slots = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        [nonzero_slots, *sums[:, nonzero_slots]], names=["slot", *output_cols]
    )


def unit_risk_position(covariance: np.ndarray, shrinkage: float) -> np.ndarray:
    """Solve ``y * (shrinkage * y + (1 - shrinkage) * covariance) == 1`` for positive y."""
    return (
        np.exp(-np.arcsinh((1 - shrinkage) * covariance / (2 * shrinkage**0.5)))
        / shrinkage**0.5
    )


def _unpack_sparse_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    slots, values = batch["slots"], batch["values"]
    arrays = (pc.list_parent_indices(slots), slots.flatten(), values.flatten())
    return tuple(array.to_numpy() for array in arrays)
