"""Small regression-tree learners, fitted for many series at once inside one task.

A series here is one region's monthly history: tens to a few hundred rows.
Spark's MLlib distributes one large fit; fitting hundreds of tiny series with
it costs seconds of job overhead each.  These NumPy routines follow the same
defaults as MLlib's regression trees so that grouped fits behave like the
MLlib models they replace:

* candidate thresholds per feature: all midpoints between neighbouring
  distinct values, as MLlib has with ``maxBins`` above the number of rows;
* a split sends ``x <= threshold`` left, needs at least ``min_instances``
  rows on each side and a positive variance reduction; the first best split
  wins ties (features in order, thresholds ascending);
* a leaf predicts the (weighted) mean label of its rows.

Gradient boosting with squared error fits the first tree to the label with
weight 1 and every later tree to ``2 * (label - prediction)`` with weight
``step``.  Random forests average trees grown on Poisson bootstrap weights,
trying a third of the features (at least one) at each node.

All functions take a series id per row (``sid``, ascending).  Every series
has its own thresholds, histograms, splits and random draws, and its rows
are processed in the order given, so a series' model is the same whichever
other series share the call.  Trees of all series grow together, one depth
level at a time, which keeps the number of NumPy calls independent of the
number of series.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps


def candidate_thresholds(x: np.ndarray) -> np.ndarray:
    """Split thresholds for one continuous feature of one series: the middle between neighbouring values."""
    values = np.unique(x)
    return (values[:-1] + values[1:]) / 2.0


class Binned:
    """Per-series bins of every feature, laid out on one local axis per series.

    For series ``s``, feature ``j`` owns local positions ``offset[s, j] ..
    offset[s, j] + len(thresholds)``; a position that is not the last of its
    feature is a candidate split ``x <= threshold``.  ``width`` is the widest
    series' axis.
    """

    def __init__(self, X: np.ndarray, sid: np.ndarray, n_series: int):
        n, d = X.shape
        starts = np.searchsorted(sid, np.arange(n_series + 1), side="left")
        thresholds = [
            [candidate_thresholds(X[starts[s]:starts[s + 1], j]) for j in range(d)]
            for s in range(n_series)
        ]
        sizes = np.array([[len(t) + 1 for t in ts] for ts in thresholds], dtype=np.int64).reshape(n_series, d)
        self.offset = np.concatenate(
            [np.zeros((n_series, 1), np.int64), np.cumsum(sizes, axis=1)[:, :-1]], axis=1
        )[:, :d]
        self.width = int(sizes.sum(axis=1).max()) if n_series and d else 1
        w = self.width
        self.feature_of = np.zeros((n_series, w), np.int64)
        self.split_of = np.zeros((n_series, w), np.int64)
        self.is_split = np.zeros((n_series, w), bool)
        self.threshold = np.zeros((n_series, w))
        self.base_pos = np.full((n_series, w), -1, np.int64)
        self.local = np.zeros((n, d), np.int64)
        for s in range(n_series):
            rows = slice(starts[s], starts[s + 1])
            for j, t in enumerate(thresholds[s]):
                o = int(self.offset[s, j])
                k = np.arange(len(t) + 1)
                self.feature_of[s, o + k] = j
                self.split_of[s, o + k] = k
                self.is_split[s, o + k[:-1]] = True
                self.threshold[s, o + k[:-1]] = t
                self.base_pos[s, o + k] = o - 1
                self.local[rows, j] = o + np.searchsorted(t, X[rows, j], side="left")


@dataclass
class Forest:
    """Fitted trees of many series as flat node arrays; the root of series ``s`` is node ``s``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, X: np.ndarray, sid: np.ndarray) -> np.ndarray:
        node = np.asarray(sid, dtype=np.int64).copy()
        rows = np.arange(len(X))
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                return self.value[node]
            r = rows[inner]
            go_left = X[r, f[inner]] <= self.threshold[node[r]]
            node[r] = np.where(go_left, self.left[node[r]], self.right[node[r]])


def fit_trees(
    X: np.ndarray,
    y: np.ndarray,
    sid: np.ndarray,
    n_series: int,
    weight: np.ndarray | None = None,
    max_depth: int = 5,
    min_instances: int = 1,
    features_per_node: int | None = None,
    rngs: list[np.random.Generator] | None = None,
    binned: Binned | None = None,
) -> Forest:
    """Grow one variance-reduction regression tree per series.

    One weighted histogram per statistic over (node, local bin) gives every
    candidate split of every node of a level, and the first maximum over a
    node's (feature, threshold) axis picks its split.  With
    ``features_per_node`` each node draws its candidate features from its
    own series' generator in ``rngs``, in the order the series' nodes were
    created.
    """
    n, d = X.shape
    w_all = np.ones(n) if weight is None else np.asarray(weight, dtype=float)
    binned = binned or Binned(X, sid, n_series)
    width = binned.width
    cap = n_series * (2 ** (max_depth + 1))
    feature = np.full(cap, -1, np.int64)
    threshold = np.zeros(cap)
    left = np.full(cap, -1, np.int64)
    right = np.full(cap, -1, np.int64)
    value = np.zeros(cap)
    used = n_series

    rows = np.nonzero(w_all > 0)[0]
    w = w_all[rows]
    wy = w * y[rows]
    wyy = wy * y[rows]
    local = binned.local[rows]
    level = np.arange(n_series, dtype=np.int64)
    level_series = np.arange(n_series, dtype=np.int64)
    forced = np.zeros(n_series, bool)
    row_node = np.asarray(sid, dtype=np.int64)[rows]
    for depth in range(max_depth + 1):
        m = len(level)
        if m == 0:
            break
        cnt = np.bincount(row_node, minlength=m).astype(float)
        sw = np.bincount(row_node, weights=w, minlength=m)
        sy = np.bincount(row_node, weights=wy, minlength=m)
        syy = np.bincount(row_node, weights=wyy, minlength=m)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = np.where(sw > 0, sy / sw, 0.0)
            parent_imp = syy / sw - mean**2
        value[level] = mean
        if depth >= max_depth or d == 0:
            break
        idx = (row_node[:, None] * width + local).ravel()
        size = m * width
        base = binned.base_pos[level_series]
        has_base = base >= 0
        base_idx = np.where(has_base, base, 0)
        stats = []
        for v in (None, w, wy, wyy):
            weights = None if v is None else np.broadcast_to(v[:, None], local.shape).ravel()
            c = np.cumsum(np.bincount(idx, weights=weights, minlength=size).reshape(m, width), axis=1)
            stats.append(c - np.where(has_base, np.take_along_axis(c, base_idx, axis=1), 0.0))
        lc, lw, ly, lyy = stats
        rc = cnt[:, None] - lc
        rw = sw[:, None] - lw
        ry = sy[:, None] - ly
        ryy = syy[:, None] - lyy
        feat_of = binned.feature_of[level_series]
        ok = binned.is_split[level_series] & (lc >= min_instances) & (rc >= min_instances) & (lw > 0) & (rw > 0)
        if features_per_node is not None and features_per_node < d:
            allowed = np.zeros((m, d), dtype=bool)
            for pos in range(m):
                allowed[pos, rngs[level_series[pos]].choice(d, size=features_per_node, replace=False)] = True
            ok &= np.take_along_axis(allowed, feat_of, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            limp = lyy / lw - (ly / lw) ** 2
            rimp = ryy / rw - (ry / rw) ** 2
            gain = parent_imp[:, None] - (lw / sw[:, None]) * limp - (rw / sw[:, None]) * rimp
        gain = np.where(ok, gain, -np.inf)
        best = np.argmax(gain, axis=1)
        ar = np.arange(m)
        best_gain = gain[ar, best]
        best_f = feat_of[ar, best]
        best_k = binned.split_of[level_series, best]
        split = (best_gain > 0) & ~forced & (cnt >= 2 * min_instances)
        sp = np.nonzero(split)[0]
        nodes = level[sp]
        feature[nodes] = best_f[sp]
        threshold[nodes] = binned.threshold[level_series[sp], best[sp]]
        lids = used + 2 * np.arange(len(sp), dtype=np.int64)
        rids = lids + 1
        used += 2 * len(sp)
        left[nodes] = lids
        right[nodes] = rids
        child_leaf = depth + 1 >= max_depth
        next_level = np.empty(2 * len(sp), np.int64)
        next_level[0::2], next_level[1::2] = lids, rids
        next_forced = np.empty(2 * len(sp), bool)
        next_forced[0::2] = child_leaf | (np.abs(limp[sp, best[sp]]) < _EPSILON)
        next_forced[1::2] = child_leaf | (np.abs(rimp[sp, best[sp]]) < _EPSILON)
        to_left = np.full(m, -1, np.int64)
        to_left[sp] = 2 * np.arange(len(sp), dtype=np.int64)
        keep = split[row_node]
        row_node, w, wy, wyy, local = row_node[keep], w[keep], wy[keep], wyy[keep], local[keep]
        f_rows = best_f[row_node]
        r_series = level_series[row_node]
        bin_rows = local[np.arange(len(row_node)), f_rows] - binned.offset[r_series, f_rows]
        go_left = bin_rows <= best_k[row_node]
        row_node = to_left[row_node] + np.where(go_left, 0, 1)
        level, level_series, forced = next_level, np.repeat(level_series[sp], 2), next_forced
    return Forest(feature[:used], threshold[:used], left[:used], right[:used], value[:used])


class Model:
    """A sum of weighted forests (boosting) or their average (random forest)."""

    def __init__(self, forests: list[Forest], weights: list[float], average: bool = False):
        self.forests, self.weights, self.average = forests, weights, average

    def predict(self, X: np.ndarray, sid: np.ndarray | None = None) -> np.ndarray:
        sid = np.zeros(len(X), np.int64) if sid is None else np.asarray(sid, dtype=np.int64)
        out = np.zeros(len(X))
        for f, w in zip(self.forests, self.weights, strict=True):
            out += w * f.predict(X, sid)
        return out / len(self.forests) if self.average else out


def _series_ids(sid: np.ndarray | None, n: int) -> tuple[np.ndarray, int]:
    if sid is None:
        return np.zeros(n, np.int64), 1
    sid = np.asarray(sid, dtype=np.int64)
    return sid, (int(sid.max()) + 1 if len(sid) else 0)


def fit_decision_tree(
    X: np.ndarray, y: np.ndarray, sid: np.ndarray | None = None, max_depth: int = 5
) -> Model:
    sid, s = _series_ids(sid, len(y))
    return Model([fit_trees(X, y, sid, s, max_depth=max_depth)], [1.0])


def fit_gbt(
    X: np.ndarray,
    y: np.ndarray,
    sid: np.ndarray | None = None,
    n_trees: int = 20,
    max_depth: int = 5,
    step: float = 0.1,
) -> Model:
    sid, s = _series_ids(sid, len(y))
    binned = Binned(X, sid, s)
    first = fit_trees(X, y, sid, s, max_depth=max_depth, binned=binned)
    forests, weights = [first], [1.0]
    pred = first.predict(X, sid)
    for _ in range(1, n_trees):
        residual = 2.0 * (y - pred)
        t = fit_trees(X, residual, sid, s, max_depth=max_depth, binned=binned)
        forests.append(t)
        weights.append(step)
        pred = pred + step * t.predict(X, sid)
    return Model(forests, weights)


def fit_random_forest(
    X: np.ndarray,
    y: np.ndarray,
    seed: int | list[int],
    sid: np.ndarray | None = None,
    n_trees: int = 20,
    max_depth: int = 5,
) -> Model:
    """``seed`` is one seed per series (a single int for a single series)."""
    sid, s = _series_ids(sid, len(y))
    seeds = [seed] if isinstance(seed, int) else list(seed)
    rngs = [np.random.default_rng(x) for x in seeds]
    binned = Binned(X, sid, s)
    per_node = max(1, int(np.ceil(X.shape[1] / 3.0)))
    starts = np.searchsorted(sid, np.arange(s + 1), side="left")
    forests = []
    for _ in range(n_trees):
        w = np.empty(len(y))
        for k in range(s):
            part = rngs[k].poisson(1.0, size=starts[k + 1] - starts[k]).astype(float)
            if len(part) and part.sum() == 0:
                part[rngs[k].integers(len(part))] = 1.0
            w[starts[k]:starts[k + 1]] = part
        forests.append(
            fit_trees(
                X, y, sid, s, weight=w, max_depth=max_depth,
                features_per_node=per_node, rngs=rngs, binned=binned,
            )
        )
    return Model(forests, [1.0] * n_trees, average=True)
