"""Double-precision vector arithmetic on array columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector))


def is_finite(vector: Column | str) -> Column:
    """Return true only if the vector is non-empty and has no null, infinite or NaN elements."""
    # ``array_contains`` returns null if the value is absent and the array contains a null.
    has_no_nan = ~F.array_contains(vector, math.nan)
    return (
        has_no_nan
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply a vector by a scalar. ``factor`` is evaluated per element, so it should be cheap."""
    return F.transform(vector, lambda element: element * factor)


def mean_vector(vector_col: str, dim: int) -> Column:
    """Return an aggregate expression for the element-wise mean of ``dim``-dimensional vectors."""
    return F.array(*(F.avg(F.col(vector_col)[index]) for index in range(dim)))
