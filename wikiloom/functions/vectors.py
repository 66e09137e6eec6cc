"""Column tests over stored dense vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 64


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_bad_element(vec) -> Column:
    return F.exists(_col(vec), lambda x: x.isNull() | F.isnan(x))


def all_zero(vec) -> Column:
    return F.forall(_col(vec), lambda x: x == 0)


def usable(vec, dim: int = DIM) -> Column:
    """A vector that can be scored: present, ``dim`` long, free of NaN and
    null elements, and not all zero."""
    v = _col(vec)
    return (v.isNotNull() & (F.size(v) == dim)
            & ~has_bad_element(v) & ~all_zero(v)).alias("usable")


def problem(vec, dims) -> Column:
    """The first problem of a landed vector: 'null', 'wrong_length', 'nan',
    'zero', or 'ok'."""
    v = _col(vec)
    return (F.when(v.isNull(), F.lit("null"))
            .when(F.size(v) != _col(dims), F.lit("wrong_length"))
            .when(has_bad_element(v), F.lit("nan"))
            .when(all_zero(v), F.lit("zero"))
            .otherwise(F.lit("ok")))


def norm(vec) -> Column:
    """L2 norm in double precision."""
    return F.sqrt(F.aggregate(_col(vec), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))
