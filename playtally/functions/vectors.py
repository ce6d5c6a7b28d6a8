"""Operations on fixed-length vectors, represented as Spark arrays or as NumPy matrices on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, sqrt


def is_valid_vector(column: str, dim: int) -> Column:
    """Return true if the array contains exactly ``dim`` elements, all finite."""
    # Spark orders NaN above all other values, and array_contains returns null if there is no match and
    # the array has nulls. A higher-order function would not use codegen.
    all_finite = f"coalesce(array_max({column}), 0) < double('inf') AND NOT array_contains({column}, float('-inf'))"
    return expr(f"coalesce(size({column}) = {dim} AND {all_finite}, false)")


def dot_product(left: str, right: str) -> Column:
    """Return the dot product in double precision, or null if either vector is null."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, xy) -> total + xy)"
    )


def pack_vector(column: str) -> Column:
    """Serialize equal-length, null-free vectors to binary, which transfers to Python much faster than arrays.

    Single precision is preserved; all other types are cast to double precision.
    """

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        values = pc.list_flatten(vectors)
        matrix = np.asarray(
            values, np.float32 if values.type == pa.float32() else np.float64
        )
        return pa.array(
            [row.tobytes() for row in matrix.reshape(len(vectors), -1)], pa.binary()
        )

    return pack(column)


def packed_dot_product(left: str, right: str, dim: int) -> Column:
    """Compute the :func:`dot_product` of two :func:`pack_vector` columns of dimension ``dim``."""

    def unpack(vectors: pa.Array) -> np.ndarray:
        dtype = f"f{len(vectors[0].as_py()) // dim}"
        return np.frombuffer(b"".join(vectors.to_numpy(False)), dtype).reshape(-1, dim)

    @arrow_udf("double")
    def compute_dot_products(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        is_valid = np.asarray(pc.and_(lhs.is_valid(), rhs.is_valid()))
        totals = np.zeros(len(lhs))
        if is_valid.any():
            products = np.multiply(
                unpack(lhs.filter(is_valid)),
                unpack(rhs.filter(is_valid)),
                dtype=np.float64,
            )
            # Sum left to right to match the floating-point rounding of dot_product.
            totals[is_valid] = sum(products.T)
        return pa.array(totals, mask=~is_valid)

    return compute_dot_products(left, right)


def vector_norm(column: str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot_product(column, column))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty batch of equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )
