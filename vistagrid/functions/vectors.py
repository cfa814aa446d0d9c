"""Embedding arithmetic as Column expressions (computed in double)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORM_FLOOR = 1e-12  # smallest divisor when scaling a vector to unit length


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_squares(v: Column | str) -> Column:
    return F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(v: Column | str) -> Column:
    return F.sqrt(sum_squares(v))


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0), lambda acc, x: acc + x)


def each_over(v: Column | str, divisor: Column) -> Column:
    """Each element of ``v``, in double, over ``divisor``, which is worked out once and not once per element."""
    return F.get(F.transform(F.array(divisor), lambda d: F.transform(_col(v), lambda x: x.cast("double") / d)), F.lit(0))


def scale_to_unit(v: Column | str, norm: Column) -> Column:
    """Each element divided by max(norm, 1e-12), in double, returned as float.

    A zero vector stays zero; a NaN element makes every element NaN.
    """
    return each_over(v, F.greatest(norm, F.lit(NORM_FLOOR))).cast("array<float>")
