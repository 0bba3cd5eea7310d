"""Air Quality Index sub-indices as native column expressions.

A sub-index interpolates linearly between the breakpoints of
:mod:`aircast.constants`.  The expressions are plain ``CASE WHEN`` chains of
literal doubles, so they constant-fold and run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aircast.constants import AQI_CAP, AQI_CONCENTRATION_KNOTS, AQI_INDEX_KNOTS, POLLUTANT_CODES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aqi_subindex(value: str | Column, code: str) -> Column:
    """Sub-index of a concentration on the scale of pollutant ``code``.

    * ``C[i-1] <= v < C[i]``: ``(v - C[i-1]) * (I[i] - I[i-1]) / (C[i] - C[i-1]) + I[i-1]``,
      unrounded;
    * ``v`` at or above the last knot: the pollutant's cap (300 for ozone,
      499 otherwise);
    * ``v < 0``: ``500 * v / C[-1]``;
    * null or NaN: null.
    """
    v = _col(value).cast("double")
    conc = [float(x) for x in AQI_CONCENTRATION_KNOTS[code]]
    idx = [float(x) for x in AQI_INDEX_KNOTS[: len(conc)]]
    last = conc[-1]
    expr = F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double"))
    expr = expr.when(v < F.lit(0.0), F.lit(500.0) * v / F.lit(last))
    for i in range(1, len(conc)):
        lo, hi = conc[i - 1], conc[i]
        piece = (v - F.lit(lo)) * F.lit(idx[i] - idx[i - 1]) / F.lit(hi - lo) + F.lit(idx[i - 1])
        expr = expr.when(v < F.lit(hi), piece)
    return expr.otherwise(F.lit(float(AQI_CAP[code])))


def aqi_subindex_by_code(value: str | Column, code: str | Column) -> Column:
    """Sub-index of ``value`` on the scale named by a per-row ``code`` column.

    Codes outside the six criteria pollutants give null.
    """
    code = _col(code)
    expr = None
    for c in POLLUTANT_CODES:
        branch = aqi_subindex(value, c)
        expr = F.when(code == F.lit(c), branch) if expr is None else expr.when(code == F.lit(c), branch)
    return expr


def overall_aqi(columns: Iterable[str | Column]) -> Column:
    """Row-wise maximum of sub-indices (nulls ignored, null when all are)."""
    return F.greatest(*[_col(c) for c in columns])


def defining_code(aqi_columns: dict[str, str], total: str | Column) -> Column:
    """The pollutant code whose sub-index equals ``total``; smallest code on ties."""
    total = _col(total)
    expr = None
    for code in sorted(aqi_columns):
        cond = F.col(aqi_columns[code]) == total
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr
