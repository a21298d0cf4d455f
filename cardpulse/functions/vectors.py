"""Dense-vector column expressions over ``array<double>`` built from higher-order
functions, so they run inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(u: Column, v: Column) -> Column:
    return F.aggregate(F.zip_with(u, v, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def scale(v: Column, by: Column) -> Column:
    return F.transform(v, lambda x: x * by)


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def literal_vector(values: list[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def cosine(u: Column, v: Column) -> Column:
    """Cosine similarity; 0 when either vector is all zeros."""
    nu, nv = norm(u), norm(v)
    return F.when((nu == 0) | (nv == 0), F.lit(0.0)).otherwise(dot(u, v) / (nu * nv))
