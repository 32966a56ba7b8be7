"""Validation and arithmetic for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 32
_QUANTIZATION_STEPS = 128


def is_valid_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check that a vector is full-length, null-free, finite and non-zero, as cosine similarity requires."""
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    # For an absent value, array_contains returns null if the array has nulls and false otherwise.
    is_complete = (F.array_size(vector) == dimensions) & ~F.array_contains(
        vector, F.lit("inf").cast("float")
    )
    return is_complete & (max_abs > 0) & (max_abs < float("inf"))


def dot(left: str, right: str, dimensions: int = DIMENSIONS) -> Column:
    """Compute the dot product of two columns, unrolled because higher-order functions lack codegen."""

    def build_sum_sql(indices: range) -> str:
        if len(indices) == 1:
            return f"double(`{left}`[{indices[0]}]) * `{right}`[{indices[0]}]"
        mid = len(indices) // 2
        return f"({build_sum_sql(indices[:mid])} + {build_sum_sql(indices[mid:])})"

    return F.expr(build_sum_sql(range(dimensions)))


def norm(vector: str, dimensions: int = DIMENSIONS) -> Column:
    return F.sqrt(dot(vector, vector, dimensions))


def quantize_direction(vector: Column) -> Column:
    """Quantize a vector's direction to small integer values.

    In 32 dimensions, vectors with the same quantized value have a cosine similarity above 0.999.
    """
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    scaled = F.zip_with(
        vector,
        F.array_repeat(max_abs, F.size(vector)),
        lambda x, scale: F.rint(x / scale * _QUANTIZATION_STEPS),
    )
    return scaled.cast("array<int>").cast("array<float>")
