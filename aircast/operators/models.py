"""One model per series, every series in one Spark job.

``series`` is the list of columns naming a series (region keys plus a
parameter or weather group).  Training rows are first reduced to the
monthly panel, so a series holds at most one row per month of history and a
group never grows with the number of daily readings, however busy its
region is.

* Tree learners (``gbt``, ``random_forest``, ``decision_tree``) run as one
  ``cogroup(...).applyInPandas`` over hash buckets of the series key: one
  shuffle brings each series' training and scoring rows into the task of
  its bucket, which fits all its series together with
  :mod:`aircast.operators.trees`.  The number of Spark jobs does not depend
  on the number of series.
* ``linear`` stays in the JVM: one aggregation computes each series' means
  and covariances (combined map-side), a vectorised solve turns the small
  per-series table into coefficients, and the predictions are a join and an
  arithmetic projection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.operators import trees
from aircast.session import ship_package

TREE_LEARNERS = ("decision_tree", "gbt", "random_forest")


def series_seed(values: Sequence[object]) -> int:
    """A stable 32-bit seed from a series key (independent of Python's hash salt)."""
    text = "\x1f".join("" if v is None else str(v) for v in values)
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=4).digest(), "big")


def fit_partitions(spark) -> int:
    """Tasks for grouped fits: ``spark.aircast.fitPartitions`` or the default parallelism."""
    configured = spark.conf.get("spark.aircast.fitPartitions", None)
    return int(configured) if configured else max(1, spark.sparkContext.defaultParallelism)


def _fit_batch(learner: str, tr: pd.DataFrame, sc: pd.DataFrame, series: list[str], features: list[str],
               label: str, seed_cols: list[str]) -> pd.DataFrame:
    """Fit every series of one learner in ``tr`` together and score its rows of ``sc``.

    Random draws are seeded from the ``seed_cols`` values of each series.
    """
    # Rows sorted by series, then features and label: a series' fit never
    # depends on the order rows arrive in, and series ids come out ascending.
    tr = tr.sort_values(series + features + [label], kind="mergesort")
    sid = tr.groupby(series, sort=False, dropna=False).ngroup().to_numpy()
    keys = tr[series].drop_duplicates().reset_index(drop=True)
    keys["_sid"] = np.arange(len(keys))
    X = tr[features].to_numpy(dtype=float)
    y = tr[label].to_numpy(dtype=float)
    if learner == "gbt":
        model = trees.fit_gbt(X, y, sid)
    elif learner == "random_forest":
        seeds = [series_seed(k) for k in keys[seed_cols].itertuples(index=False, name=None)]
        model = trees.fit_random_forest(X, y, seeds, sid)
    elif learner == "decision_tree":
        model = trees.fit_decision_tree(X, y, sid)
    else:
        raise ValueError(f"unknown tree learner {learner!r}")
    scored = sc.merge(keys, on=series, how="inner")
    scored["prediction"] = model.predict(scored[features].to_numpy(dtype=float), scored["_sid"].to_numpy())
    return scored.drop(columns="_sid")


def _tree_fit_predict(
    train: DataFrame,
    score: DataFrame,
    series: Sequence[str],
    features: Sequence[str],
    label: str,
    learner_col: str | None,
    default_learner: str,
) -> DataFrame:
    series = list(series)
    features = list(features)
    group = series + ([learner_col] if learner_col else [])
    train_cols = group + [c for c in features + [label] if c not in group]
    out_schema = T.StructType(score.schema.fields + [T.StructField("prediction", T.DoubleType())])
    out_cols = [f.name for f in out_schema.fields]
    ship_package(train.sparkSession)

    def fit_bucket(_key: tuple, tr: pd.DataFrame, sc: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if not tr.empty and not sc.empty:
            learners = tr[learner_col].unique() if learner_col else [default_learner]
            for learner in sorted(learners):
                t = tr[tr[learner_col] == learner] if learner_col else tr
                s = sc[sc[learner_col] == learner] if learner_col else sc
                if not s.empty:
                    parts.append(_fit_batch(str(learner), t, s, group, features, label, series)[out_cols])
        if not parts:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in out_cols})
        return pd.concat(parts, ignore_index=True)

    # Series are hashed into a fixed number of buckets, one task each.  A
    # bucket's series are fitted together (see aircast.operators.trees), so
    # Python is entered once per bucket, not once per series.  The rows are
    # monthly aggregates, so a bucket holds about 1/n of the panel however
    # busy any region is.  Fresh column identities on both sides let a plan
    # co-group with a plan derived from the same table.
    n = fit_partitions(train.sparkSession)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in series]), F.lit(n)).alias("_bucket")
    left = train.select(bucket, *[F.col(c).alias(c) for c in train_cols]).repartition(n, "_bucket")
    right = score.select(bucket, *[F.col(c).alias(c) for c in score.columns]).repartition(n, "_bucket")
    return (
        left.groupBy("_bucket")
        .cogroup(right.groupBy("_bucket"))
        .applyInPandas(lambda k, a, b: fit_bucket(k, a.drop(columns="_bucket"), b.drop(columns="_bucket")),
                       schema=out_schema)
    )


def _moments(features: Sequence[str], label: str) -> list[F.Column]:
    """Count, means and population covariances of the features and the label; combined map-side."""
    columns = [*features, label]
    pairs = [F.covar_pop(a, b).alias(f"_c{i}_{j}") for i, a in enumerate(columns) for j, b in enumerate(columns) if i <= j]
    return [F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)], *pairs]


def _read_moments(row: dict, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, means and covariance matrix of ``size`` columns, the label last."""
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = row[f"_c{i}_{j}"]
    return row["_n"], np.array([row[f"_m{i}"] for i in range(size)], dtype=float), covariance


def _least_squares(n: int, means: np.ndarray, covariance: np.ndarray, tol: float = 1e-10) -> tuple[float, np.ndarray] | None:
    """Intercept and coefficients, or None when features and intercept are linearly dependent."""
    C, cy, x = covariance[:-1, :-1], covariance[:-1, -1], means[:-1]
    sd = np.sqrt(np.clip(np.diag(C), 0.0, None))
    if n < len(x) + 1 or np.any(sd <= 1e-12 * np.maximum(1.0, np.abs(x))) or np.linalg.eigvalsh(C / np.outer(sd, sd)).min() <= tol:
        return None
    beta = np.linalg.solve(C, cy)
    return float(means[-1] - beta @ x), beta


def linear_coefficients(train: DataFrame, series: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """Least-squares coefficients with intercept per series, from Spark aggregates.

    Means and population covariances are combined map-side, so a series of
    any length costs one small row per task.  A series whose features,
    together with the intercept, are linearly dependent (for example a
    single year of history) has no unique fit and gets no row.  Columns:
    ``*series, intercept, coef_<feature>...``.
    """
    series, features = list(series), list(features)
    ship_package(train.sparkSession)
    stats = train.groupBy(*series).agg(*_moments(features, label))
    names = ["intercept", *[f"coef_{f}" for f in features]]
    out_schema = T.StructType([stats.schema[c] for c in series] + [T.StructField(c, T.DoubleType()) for c in names])

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                if fit := _least_squares(*_read_moments(rec, len(features) + 1)):
                    rows.append([*[rec[c] for c in series], fit[0], *fit[1]])
            yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return stats.mapInPandas(solve, schema=out_schema)


def linear_fold_errors(rows: DataFrame, series: Sequence[str], fold: str, features: Sequence[str], label: str) -> DataFrame:
    """Mean squared error of each fold under the least-squares fit of the series' other folds.

    One aggregation gives each fold's means and covariances.  Those of the
    other folds follow by combining them, and the error from the coefficients
    and the fold's own, so no row is repeated per fold or read again.  Folds
    whose complement has no unique fit get no row.  Columns: ``*series, mse``.
    """
    series, features = list(series), list(features)
    ship_package(rows.sparkSession)
    stats = rows.groupBy(*series, fold).agg(*_moments(features, label))
    per_series = stats.groupBy(*series).agg(F.collect_list(F.struct(*[c for c in stats.columns if c not in (*series, fold)])).alias("_folds"))
    out_schema = T.StructType([stats.schema[c] for c in series] + [T.StructField("mse", T.DoubleType())])

    def combined(parts):
        n = sum(p[0] for p in parts)
        means = sum(p[0] * p[1] for p in parts) / n
        return n, means, sum(p[0] * (p[2] + np.outer(p[1] - means, p[1] - means)) for p in parts) / n

    def score(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                folds = [_read_moments(f, len(features) + 1) for f in rec["_folds"]]
                for k, (_, means, covariance) in enumerate(folds):
                    others = folds[:k] + folds[k + 1 :]
                    if others and (fit := _least_squares(*combined(others))):
                        weights = np.append(-fit[1], 1.0)
                        out.append([*[rec[c] for c in series], (weights @ means - fit[0]) ** 2 + weights @ covariance @ weights])
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return per_series.mapInPandas(score, schema=out_schema)


def linear_predict(score: DataFrame, coefficients: DataFrame, series: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Score rows with their series' linear coefficients (inner join, native arithmetic)."""
    pred = F.col("intercept")
    for f in features:
        pred = pred + F.col(f"coef_{f}") * F.col(f)
    joined = score.join(coefficients, list(series), "inner")
    return joined.select(*score.columns, pred.alias("prediction"))


def fit_predict(
    train: DataFrame,
    score: DataFrame,
    series: Sequence[str],
    features: Sequence[str],
    label: str,
    learner: str = "gbt",
) -> DataFrame:
    """Fit ``learner`` on each series' training rows and score its scoring rows.

    ``score`` must hold the ``series`` and ``features`` columns; all its
    columns are kept and ``prediction`` (double) is added.  Series without
    training rows (or, for ``linear``, without a unique fit) get no rows.
    Rows with a null feature or label must be removed beforehand.
    """
    if learner == "linear":
        return linear_predict(score, linear_coefficients(train, series, features, label), series, features)
    if learner not in TREE_LEARNERS:
        raise ValueError(f"unknown learner {learner!r}")
    return _tree_fit_predict(train, score, series, features, label, None, learner)


def fit_predict_learners(
    train: DataFrame,
    score: DataFrame,
    series: Sequence[str],
    features: Sequence[str],
    label: str,
    learner_col: str = "learner",
) -> DataFrame:
    """Like :func:`fit_predict`, with the learner named per row by ``learner_col``.

    ``train`` and ``score`` both carry ``learner_col``; each (series,
    learner) pair is fitted once.  Tree learners share one grouped pass and
    linear rows take the JVM path; the two results are unioned.
    """
    series = list(series)
    is_lin = F.col(learner_col) == F.lit("linear")
    trees_out = _tree_fit_predict(
        train.where(~is_lin), score.where(~is_lin), series, features, label, learner_col, "gbt"
    )
    lin_series = series + [learner_col]
    lin_out = linear_predict(
        score.where(is_lin),
        linear_coefficients(train.where(is_lin), lin_series, features, label),
        lin_series,
        features,
    )
    return trees_out.unionByName(lin_out)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """A vector column of ``columns`` for MLlib estimators (grouped fits use the plain columns)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def grouped_gbt(train: DataFrame, score: DataFrame, series, features, label) -> DataFrame:
    """Boosted trees per series: 20 trees, depth 5, step 0.1, squared error."""
    return fit_predict(train, score, series, features, label, "gbt")


def grouped_linear(train: DataFrame, score: DataFrame, series, features, label) -> DataFrame:
    """Least squares with intercept per series; series without a unique fit get no rows."""
    return fit_predict(train, score, series, features, label, "linear")


def grouped_random_forest(train: DataFrame, score: DataFrame, series, features, label) -> DataFrame:
    """A 20-tree random forest per series, its draws seeded from the series key."""
    return fit_predict(train, score, series, features, label, "random_forest")


def grouped_decision_tree(train: DataFrame, score: DataFrame, series, features, label) -> DataFrame:
    """One depth-5 regression tree per series."""
    return fit_predict(train, score, series, features, label, "decision_tree")
