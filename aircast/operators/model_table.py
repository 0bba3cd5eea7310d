"""Boosted-tree models as table rows: fitted in tasks, kept, compared and scored by Spark expressions.

A row holds one series' model next to the rows that it learned from, so
whoever reads the model can tell whether it is still up to date.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.operators import trees
from aircast.operators.models import fit_partitions
from aircast.session import ship_package

#: Series fitted in one pass, which bounds a task's memory.
SERIES_AT_ONCE = 200
DEPTH = 5

#: All trees of a model in one set of node arrays.  A row goes from node k to ``below[k]`` if its feature number
#: ``feature[k]`` is at most ``threshold[k]``, else to ``above[k]``.  Leaves lead to themselves.
NODE_ARRAYS = T.StructType(
    [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("roots", "feature", "below", "above")]
    + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("threshold", "value")]
)


def training_sets(train: DataFrame, series: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """One row per series with ``rows``: its features and label as numbers, sorted.

    Meant for monthly tables, where a series has one row per month of history.
    """
    row = F.array(*[F.col(c).cast("double") for c in (*features, label)])
    return train.groupBy(*series).agg(F.sort_array(F.collect_list(row)).alias("rows"))


def same_rows(a: str, b: str, tolerance: float = 1e-9) -> Column:
    """Whether two sorted training sets are equal but for a relative rounding difference; false if one is null."""
    close = lambda x, y: F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y))
    pairs = F.flatten(F.zip_with(a, b, lambda x, y: F.zip_with(x, y, close)))
    return F.coalesce(F.forall(pairs, lambda ok: ok), F.lit(False))


def _node_arrays(model: trees.Model, count: int) -> Iterator[dict[str, np.ndarray]]:
    """The nodes of each of ``count`` series, numbered anew from 0."""
    sizes = [len(f.value) for f in model.forests]
    first = np.cumsum([0, *sizes[:-1]])
    join = lambda name: np.concatenate([getattr(f, name) for f in model.forests])
    inner, own = join("feature") >= 0, np.arange(sum(sizes))
    below, above = (np.where(inner, join(side) + np.repeat(first, sizes), own) for side in ("left", "right"))
    value = np.concatenate([w * f.value for f, w in zip(model.forests, model.weights, strict=True)])
    roots = first[:, None] + np.arange(count)
    owner = np.empty(len(own), np.int64)
    owner[roots] = np.arange(count)
    level = roots.ravel()
    while len(level := level[inner[level]]):
        owner[below[level]] = owner[above[level]] = owner[level]
        level = np.concatenate([below[level], above[level]])
    order = np.argsort(owner, kind="stable")
    start = np.searchsorted(owner[order], np.arange(count + 1))
    place = np.empty_like(own)
    place[order] = own - start[owner[order]]
    for s in range(count):
        nodes = order[start[s] : start[s + 1]]
        yield {
            "roots": place[roots[:, s]],
            "feature": np.maximum(join("feature")[nodes], 0),
            "threshold": join("threshold")[nodes],
            "below": place[below[nodes]],
            "above": place[above[nodes]],
            "value": value[nodes],
        }


def fit_models(sets: DataFrame) -> DataFrame:
    """Add ``model`` to :func:`training_sets`: 20 boosted trees of depth 5 per series, step 0.1."""
    spark = sets.sparkSession
    ship_package(spark)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_AT_ONCE):
                part = batch.iloc[at : at + SERIES_AT_ONCE].reset_index(drop=True)
                table = np.vstack([np.vstack(rows) for rows in part["rows"]])
                series = np.repeat(np.arange(len(part)), part["rows"].map(len))
                model = trees.fit_gbt(table[:, :-1], table[:, -1], series, max_depth=DEPTH)
                yield part.join(pd.DataFrame(list(_node_arrays(model, len(part)))))

    keys = [c for c in sets.columns if c != "rows"]
    spread = sets.repartition(fit_partitions(spark), *keys)
    fitted = spread.mapInPandas(fit, T.StructType([*sets.schema.fields, *NODE_ARRAYS.fields]))
    return fitted.select(*sets.columns, F.struct(*NODE_ARRAYS.fieldNames()).alias("model"))


def model_prediction(*features: Column) -> Column:
    """What the row's ``model`` predicts for these features, given in the order that it learned them."""
    x = F.array(*[f.cast("double") for f in features])
    at = lambda name, node: F.get(F.col(f"model.{name}"), node)
    step = lambda node, _: F.when(F.get(x, at("feature", node)) <= at("threshold", node), at("below", node)).otherwise(at("above", node))
    leaf = lambda root: F.aggregate(F.array(*[F.lit(k) for k in range(DEPTH)]), root, step)
    return F.aggregate("model.roots", F.lit(0.0), lambda total, root: total + at("value", leaf(root)))
