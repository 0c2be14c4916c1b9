import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocktally.llm import queries, whitening
from stocktally.llm.subspace import ConvergenceError, leading_eigenpairs
from stocktally.llm.whitening import fit_whitening, whiten
from tests.support import collect_sorted

INVALID_VECTORS = [
    None,
    [],
    [None] * 6,
    [1.0] * 5 + [float("nan")],
    [float("-inf")] * 6,
    [1.0, 2.0],
]
SPECTRA = {
    "flat": np.linspace(76, 53, 64),
    "flat below a spike": np.append(1e6, np.linspace(76, 53, 63)),
    "flat above a few zeros": np.append(np.linspace(76, 60, 197), np.zeros(3)),
    "decaying": 1 / np.arange(1, 301) ** 2,
    "of low rank": np.append(np.linspace(9, 1, 20), np.zeros(80)),
    "tied across the cut": np.repeat([5.0, 3.0, 1.0], [20, 40, 40]),
    "all tied": np.ones(64),
}


def embeddings(spark, vectors: list):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    ).coalesce(3)
    return df.selectExpr("*", "'extra' as whitened", "'extra' as rows")


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    return basis * (eigenvalues / eigenvalues.sum()) @ basis.T


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_converge_using_only_thin_matrix_products(spectrum):
    matrix = make_matrix_with_spectrum(SPECTRA[spectrum])
    block_widths = []

    def multiply(block: np.ndarray) -> np.ndarray:
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, _ = leading_eigenpairs(
        multiply, len(matrix), 32, 1e-13, 200
    )
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:32], abs=1e-13
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 2e-13 * eigenvalues[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(32)).max() < 1e-13
    assert max(block_widths) == 48


def test_raises_when_eigenpairs_do_not_converge():
    matrix = make_matrix_with_spectrum(SPECTRA["flat"])
    with pytest.raises(ConvergenceError):
        leading_eigenpairs(lambda block: matrix @ block, 64, 32, 1e-13, 3)


def test_whitens_vectors_with_large_mean_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_BYTES", 100)
    matrix = 1e9 + np.random.default_rng(2).standard_normal((90, 6)) * [
        9,
        7,
        5,
        3,
        2,
        1,
    ]
    matrix[60:] = matrix[0]
    embeddings_df = embeddings(spark, [*matrix.tolist(), *INVALID_VECTORS])
    model = fit_whitening(embeddings_df, components=1)
    centred = (matrix - 1e9) - (matrix - 1e9).mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / 90)
    expected = (
        centred
        @ eigenvectors[:, -1]
        * np.sign(eigenvectors[np.abs(eigenvectors[:, -1]).argmax(), -1])
        / np.sqrt(variances[-1])
    )
    assert (model.count, model.total_variance) == (
        90,
        pytest.approx(variances.sum(), rel=1e-12),
    )
    assert collect_sorted(whiten(embeddings_df, model), "vec_id", "whitened") == [
        (vec_id, [pytest.approx(value, abs=1e-11)])
        for vec_id, value in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("vectors", "count", "components"),
    [
        ([], 0, 0),
        (INVALID_VECTORS[:5], 0, 0),
        ([[0.1, 0.7]] * 7, 7, 0),
        ([[0.0] * 9, [1.0] * 9, [2.0] * 8 + [0.0]], 3, 2),
    ],
)
def test_drops_zero_variance_components(spark, vectors, count, components):
    model = fit_whitening(embeddings(spark, vectors))
    assert [
        len(row.whitened) for row in whiten(embeddings(spark, vectors), model).collect()
    ] == [components] * count
    assert model.count == count and model.identity_error < 1e-12


def test_query_matches_dense_eigendecomposition(spark, tables, tmp_path):
    valid_vectors = (
        pq.read_table(f"{tables}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    invalid_vectors = [
        None,
        *(
            [value, *valid_vectors[0][1:]]
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ),
    ]
    columns = {
        "vec_id": range(len(valid_vectors) + len(invalid_vectors)),
        "embedding": pa.array(valid_vectors + invalid_vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    result = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(valid_vectors), 32)
        for name in result.column_names
    }

    quantized = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled_deviations / len(quantized)
    variances, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(centred.T @ centred / len(quantized))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(variances[:32])
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((actual["whitened"] * expected).sum(axis=0))
        ).max()
        < 1e-9
    )
    assert np.abs(actual["explained"] - variances[:32] / variances.sum()).max() < 1e-14
    assert (actual["deviation"].T == np.square(scaled_deviations).sum(axis=1)).all()
    assert (actual["n"] == len(quantized)).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_query_returns_no_rows_for_empty_table(spark, tmp_path):
    columns = {
        "vec_id": pa.array([], pa.int64()),
        "embedding": pa.array([], pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
