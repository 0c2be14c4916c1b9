"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The covariance matrix is never materialised. Tasks compute ``X.T @ (X @ Q)`` for their centred vectors X and a thin
matrix Q. Only matrices of that shape (dimensions by about 1.5 times the component count) are sent out or collected.

The input has ``vec_id`` and ``embedding``, a numeric array. A row is dropped if its vector is null or empty, contains
a null or non-finite value, or does not have the most common length (ties go to the longest). Duplicate rows are
counted each time they occur, ids may be null, and other columns are ignored.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stocktally.llm.arrays import to_list_array
from stocktally.llm.steps import stored, limit_arrow_batch_size
from stocktally.llm.subspace import leading_eigenpairs
from stocktally.sources.scratch import scratch_scope

# Target bytes of packed vectors per task in each pass. With smaller tasks, startup overhead would dominate.
TASK_BYTES = 32 * 2**20

_BLOCK_SCHEMA = "dimensions long, rows long, origin binary, offsets binary"


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``count`` vectors.

    The mean is split into an integer-valued ``origin`` plus ``offset`` to preserve precision far from zero.
    The columns of ``components`` are unit eigenvectors of the population covariance, each with its largest-magnitude
    entry positive. ``variances`` holds their eigenvalues in descending order, and ``total_variance`` is the trace.
    ``identity_error`` is the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fit_whitening(
    vectors: DataFrame,
    components: int = 32,
    tolerance: float = 1e-13,
    max_passes: int = 1000,
) -> WhiteningModel:
    """Fit the top ``components`` principal components, with residuals within ``tolerance`` relative to the top variance.

    Components whose variance is within that tolerance of zero cannot be scaled and are dropped. Rank-deficient
    input (few, short or identical vectors) therefore yields fewer components, and empty input yields none. For
    tied variances, the components are an arbitrary orthogonal basis of the eigenspace.
    """
    with scratch_scope():
        blocks, count, dimensions = _pack_vector_blocks(vectors)
        origin = np.rint(
            _sum_over_blocks(blocks, 0, 0, lambda rows: rows.sum(axis=0))
            / max(count, 1)
        )
        offset = _sum_over_blocks(
            blocks, origin, 0, lambda rows: rows.sum(axis=0)
        ) / max(count, 1)

        def compute_mean(block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return _sum_over_blocks(blocks, origin, offset, block_fn) / max(count, 1)

        trace = float(compute_mean(lambda rows: np.square(rows).sum(axis=0)).sum())
        if trace <= np.square(tolerance * offset).sum():
            return WhiteningModel(
                count, origin, offset, np.zeros((dimensions, 0)), np.zeros(0), 0.0, 0.0
            )

        def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
            return (
                compute_mean(lambda rows: rows.T @ (rows @ basis)).reshape(basis.shape)
                / trace
            )

        eigenpairs = leading_eigenpairs(
            multiply_by_covariance,
            dimensions,
            min(components, dimensions),
            tolerance,
            max_passes,
        )
        variance_ratios, eigenvectors, _ = eigenpairs.part(
            0, np.count_nonzero(eigenpairs.values > tolerance * eigenpairs.values[0])
        )
        eigenvectors = eigenvectors * np.sign(
            eigenvectors[
                np.abs(eigenvectors).argmax(axis=0), np.arange(len(variance_ratios))
            ]
        )
        error = _compute_whitening_error(
            compute_mean, eigenvectors / np.sqrt(variance_ratios * trace)
        )
        return WhiteningModel(
            count, origin, offset, eigenvectors, variance_ratios * trace, trace, error
        )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``whitened`` (one value per component) for vectors of the model's dimension."""
    limit_arrow_batch_size(vectors.sparkSession)
    origin = model.origin
    offset = model.offset
    projection = model.components / np.sqrt(model.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, matrix in _iter_matrices_by_length(batch["embedding"]):
                if matrix.shape[1] == len(origin):
                    whitened = (matrix - origin - offset) @ projection
                    list_offsets = np.arange(len(matrix) + 1) * whitened.shape[1]
                    yield batch.take(row_indices).append_column(
                        "whitened", to_list_array(whitened.ravel(), list_offsets)
                    )

    input_df = vectors.select("vec_id", "embedding")
    return input_df.mapInArrow(
        project, input_df.withColumn("whitened", lit(None).cast("array<double>")).schema
    )


def _iter_matrices_by_length(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by length, and yield each group's row indices and float64 matrix."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        row_indices = np.flatnonzero(lengths == length)
        values = vectors.take(row_indices).flatten().cast(pa.float64(), safe=False)
        matrix = values.to_numpy(zero_copy_only=False).reshape(-1, length)
        is_finite = np.isfinite(matrix).all(axis=1)
        if is_finite.any():
            yield row_indices[is_finite], matrix[is_finite]


def _pack_vector_blocks(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialise vectors as dense blocks, which scan far faster than arrays. Also return the vector count and dimension.

    Each block stores offsets from its own origin, using the narrowest lossless float dtype.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _iter_matrices_by_length(batch["embedding"]):
                origin = np.rint(matrix[0])
                offsets = matrix - origin
                with np.errstate(over="ignore"):
                    dtype = next(
                        dtype
                        for dtype in ("f2", "f4", "f8")
                        if np.array_equal(offsets.astype(dtype), offsets)
                    )
                payload = {
                    "origin": [origin.tobytes()],
                    "offsets": [offsets.astype(dtype).tobytes()],
                }
                yield pa.record_batch(
                    {"dimensions": [len(origin)], "rows": [len(matrix)]} | payload
                )

    blocks = stored(vectors.select("embedding").mapInArrow(pack, _BLOCK_SCHEMA))
    sizes = blocks.groupBy("dimensions").agg(
        F.sum("rows").alias("rows"), F.sum(F.length("offsets")).alias("bytes")
    )
    count, dimensions, total_bytes = sizes.agg(
        F.max(struct("rows", "dimensions", "bytes"))
    ).first()[0] or (0, 0, 0)
    valid_blocks = blocks.filter(col("dimensions") == dimensions).select(
        "rows", "origin", "offsets"
    )
    return valid_blocks.coalesce(total_bytes // TASK_BYTES + 1), count, dimensions


def _sum_over_blocks(
    blocks: DataFrame,
    origin: np.ndarray | int,
    offset: np.ndarray | int,
    block_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks, centred on ``origin + offset``, in one pass. The result is flattened."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for num_rows, block_origin, data in zip(*batch.columns):
                block_origin = np.frombuffer(block_origin.as_buffer())
                data = data.as_buffer()
                itemsize = len(data) // (num_rows.as_py() * len(block_origin))
                offsets = np.frombuffer(data, f"f{itemsize}").reshape(
                    -1, len(block_origin)
                )
                partial_sum = block_fn(offsets + (block_origin - origin - offset))
                total = partial_sum if total is None else total + partial_sum
        if total is not None:
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    sums = (
        blocks.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return sums.toArrow().sort_by("cell")[1].to_numpy()


def _compute_whitening_error(
    compute_mean: Callable[[Callable], np.ndarray], projection: np.ndarray
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        whitened = rows @ projection
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    mean, *second_moments = compute_mean(compute_moments).reshape(
        -1, projection.shape[1]
    )
    return float(
        np.abs(second_moments - np.outer(mean, mean) - np.eye(len(mean))).max()
    )
