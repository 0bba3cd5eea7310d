"""Forecast grids: the region-months a forecast must cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_grid(grid: DataFrame, keys: Sequence[str] = ("state_code",)) -> DataFrame:
    """Distinct complete grid rows with a month between 1 and 12.

    Incomplete rows (any null) and repeated rows are dropped; values are kept
    as they are.  Columns: ``*keys, month, year``.
    """
    cols = [*keys, "month", "year"]
    out = grid.select(*[F.col(c).cast("int").alias(c) for c in cols])
    cond = F.col("month").between(1, 12)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return out.where(cond).distinct()


def generate_grid(regions: DataFrame, keys: Sequence[str], year: int) -> DataFrame:
    """Every distinct region crossed with months 1-12 of ``year``.

    The twelve months come from a literal array exploded per region, so the
    output grows linearly with the regions and needs no join.
    """
    return (
        regions.select(*keys)
        .distinct()
        .select(
            *keys,
            F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
            F.lit(year).cast("int").alias("year"),
        )
    )
