"""A small histogram gradient booster for squared error, run inside one grouped task per region.

Second-order boosting as in Chen and Guestrin (2016): start from the mean, grow each tree level by
level on binned features, choose the split with the highest gain
``T(GL)^2/(HL+lambda) + T(GR)^2/(HR+lambda) - T(G)^2/(H+lambda)`` (T soft-thresholds by
``reg_alpha``), split only when the gain exceeds ``gamma`` and both children keep a hessian sum of at
least ``min_child_weight``; a leaf holds ``-T(G)/(H+lambda)`` scaled by the learning rate. Missing
values go the way that gains more. Rows and columns may be sampled per tree with a seeded
generator, so the same data and seed give the same trees.

A fitted model is a table of nodes: (tree, node, feature, threshold, left, right, default_left,
value); tree 0 is a single leaf holding the starting value. A row goes left when
``x < threshold`` (or x is missing and ``default_left``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "default_left", "value"]


def _cuts(x: np.ndarray, max_bins: int) -> np.ndarray:
    v = x[~np.isnan(x)]
    if v.size == 0:
        return np.empty(0)
    u = np.unique(v)
    if u.size <= max_bins:
        return u[1:]
    q = np.quantile(v, np.linspace(0, 1, max_bins + 1)[1:-1], method="lower")
    c = np.unique(q)
    return c[c > u[0]]


def _soft(g: np.ndarray, alpha: float) -> np.ndarray:
    if alpha == 0.0:
        return g
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def _best_per_slot(gain: np.ndarray, slot: np.ndarray, n_slots: int) -> np.ndarray:
    """Index of the first maximum of ``gain`` per slot; ``slot`` is sorted ascending."""
    starts = np.searchsorted(slot, np.arange(n_slots))
    gmax = np.maximum.reduceat(gain, starts)
    cand = np.flatnonzero(gain == gmax[slot])
    _, first = np.unique(slot[cand], return_index=True)
    return cand[first]


def fit(
    X: np.ndarray,
    y: np.ndarray,
    n_estimators: int = 100,
    learning_rate: float = 0.3,
    max_depth: int = 6,
    min_child_weight: float = 1.0,
    gamma: float = 0.0,
    reg_alpha: float = 0.0,
    reg_lambda: float = 1.0,
    subsample: float = 1.0,
    colsample_bytree: float = 1.0,
    seed: int = 42,
    max_bins: int = 256,
    track_loss: bool = False,
):
    """Fit the ensemble; returns (nodes DataFrame, training predictions, per-tree training loss).

    Split search per level is dense over all bins while few nodes are open, and runs over the
    non-empty (node, feature, bin) cells only once many small nodes are open, so a level never
    costs more than about rows x features.
    """
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, nf = X.shape
    rng = np.random.default_rng(seed)
    cuts = [_cuts(X[:, f], max_bins) for f in range(nf)]
    nbins = np.array([len(c) + 1 for c in cuts], dtype=np.int64)  # real bins 0..len(c); missing = nbins
    B = np.empty((n, nf), dtype=np.int64)
    for f in range(nf):
        col = X[:, f]
        b = np.searchsorted(cuts[f], col, side="right")
        b[np.isnan(col)] = nbins[f]
        B[:, f] = b
    any_missing = bool(np.isnan(X).any())
    lam, alpha, mcw = float(reg_lambda), float(reg_alpha), float(min_child_weight)
    directions = (False, True) if any_missing else (True,)

    base = float(y.mean()) if n else 0.0
    pred = np.full(n, base)
    frames = [pd.DataFrame({"tree": [0], "node": [0], "feature": [-1], "threshold": [np.nan], "left": [-1],
                            "right": [-1], "default_left": [True], "value": [base]})]
    losses = []
    n_cols = max(1, int(round(colsample_bytree * nf))) if colsample_bytree < 1 else nf

    for t in range(1, int(n_estimators) + 1):
        g = pred - y
        h = np.ones(n)
        if subsample < 1.0:
            keep = rng.random(n) < subsample
            g = np.where(keep, g, 0.0)
            h = np.where(keep, h, 0.0)
        feats = np.sort(rng.choice(nf, n_cols, replace=False)) if n_cols < nf else np.arange(nf)
        k = len(feats)
        seg_len = nbins[feats] + 1
        off = np.concatenate([[0], np.cumsum(seg_len)[:-1]])
        TB = int(seg_len.sum())
        cell_feat = np.repeat(np.arange(k), seg_len)
        cell_bin = np.arange(TB) - off[cell_feat]
        cell_miss = cell_bin == nbins[feats][cell_feat]
        cell_ok = ~cell_miss & (cell_bin < nbins[feats][cell_feat] - 1)
        C = B[:, feats] + off[None, :]

        feat_of = [-1]
        thr_of = [np.nan]
        left_of = [-1]
        right_of = [-1]
        dl_of = [True]
        node_of_row = np.zeros(n, dtype=np.int64)
        Gn = np.array([g.sum()])
        Hn = np.array([h.sum()])
        active = np.array([0])
        for depth in range(int(max_depth)):
            active = active[(Hn[active] >= 2 * mcw) & (Hn[active] > 0)]
            S = len(active)
            if S == 0:
                break
            slot_of_node = np.full(len(feat_of), -1, dtype=np.int64)
            slot_of_node[active] = np.arange(S)
            s_row = slot_of_node[node_of_row]
            m = s_row >= 0
            Gs, Hs = Gn[active], Hn[active]
            keys = (s_row[m, None] * TB + C[m]).ravel()
            gw = np.repeat(g[m], k)
            hw = np.repeat(h[m], k)
            if S * TB <= 4 * keys.size:
                Gh = np.bincount(keys, weights=gw, minlength=S * TB)
                Hh = np.bincount(keys, weights=hw, minlength=S * TB)
                uniq = np.flatnonzero(Hh)
                Gh, Hh = Gh[uniq], Hh[uniq]
            else:
                uniq, inv = np.unique(keys, return_inverse=True)
                Gh = np.bincount(inv, weights=gw)
                Hh = np.bincount(inv, weights=hw)
                nz = Hh > 0
                uniq, Gh, Hh = uniq[nz], Gh[nz], Hh[nz]
            # Only non-empty cells are split candidates: a split after an empty bin sends the same
            # rows left as the split after the last non-empty bin below it, which comes first.
            cslot = uniq // TB
            ccell = uniq % TB
            seg = cslot * k + cell_feat[ccell]
            change = np.empty(seg.size, dtype=bool)
            change[0] = True
            change[1:] = seg[1:] != seg[:-1]
            seg_idx = np.cumsum(change) - 1
            starts = np.flatnonzero(change)
            CG, CH = np.cumsum(Gh), np.cumsum(Hh)
            GL = CG - (CG - Gh)[starts][seg_idx]
            HL = CH - (CH - Hh)[starts][seg_idx]
            is_miss = cell_miss[ccell]
            Gm = np.bincount(seg_idx, weights=np.where(is_miss, Gh, 0.0))[seg_idx]
            Hm = np.bincount(seg_idx, weights=np.where(is_miss, Hh, 0.0))[seg_idx]
            G, H = Gs[cslot], Hs[cslot]
            parent = _soft(G, alpha) ** 2 / (H + lam)
            ok = cell_ok[ccell]
            best_gain = np.full(seg.size, -np.inf)
            best_dl = np.zeros(seg.size, dtype=bool)
            for default_left in directions:
                gl = GL + Gm if default_left else GL
                hl = HL + Hm if default_left else HL
                gr, hr = G - gl, H - hl
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = _soft(gl, alpha) ** 2 / (hl + lam) + _soft(gr, alpha) ** 2 / (hr + lam) - parent
                gain = np.where(ok & (hl >= mcw) & (hr >= mcw), gain, -np.inf)
                better = gain > best_gain
                best_gain = np.where(better, gain, best_gain)
                best_dl = np.where(better, default_left, best_dl)
            pick = _best_per_slot(best_gain, cslot, S)
            split = best_gain[pick] > max(gamma, 1e-12)
            if not split.any():
                break
            n_split = int(split.sum())
            first_child = len(feat_of)
            lc = np.full(S, -1, dtype=np.int64)
            rc = np.full(S, -1, dtype=np.int64)
            lc[split] = first_child + 2 * np.arange(n_split)
            rc[split] = lc[split] + 1
            sj = cell_feat[ccell[pick]]
            sb = cell_bin[ccell[pick]]
            sdl = best_dl[pick]
            for i in np.flatnonzero(split):
                node = int(active[i])
                f = int(feats[sj[i]])
                feat_of[node] = f
                thr_of[node] = float(cuts[f][sb[i]])
                left_of[node] = int(lc[i])
                right_of[node] = int(rc[i])
                dl_of[node] = bool(sdl[i])
            feat_of += [-1] * (2 * n_split)
            thr_of += [np.nan] * (2 * n_split)
            left_of += [-1] * (2 * n_split)
            right_of += [-1] * (2 * n_split)
            dl_of += [True] * (2 * n_split)
            rows = np.flatnonzero(m)
            rs = s_row[rows]
            moving = split[rs]
            rows, rs = rows[moving], rs[moving]
            fcol = feats[sj[rs]]
            b = B[rows, fcol]
            go_left = np.where(b == nbins[fcol], sdl[rs], b <= sb[rs])
            node_of_row[rows] = np.where(go_left, lc[rs], rc[rs])
            Gn = np.bincount(node_of_row, weights=g, minlength=len(feat_of))
            Hn = np.bincount(node_of_row, weights=h, minlength=len(feat_of))
            active = np.concatenate([lc[split], rc[split]])
        n_nodes = len(feat_of)
        # Splits come from the sampled rows, leaf values from all rows, so that no tree raises the loss.
        Gn = np.bincount(node_of_row, weights=pred - y, minlength=n_nodes)
        Hn = np.bincount(node_of_row, minlength=n_nodes)
        feat_arr = np.array(feat_of, dtype=np.int64)
        value = np.where(feat_arr < 0, -_soft(Gn, alpha) / (Hn + lam) * learning_rate, 0.0)
        pred = pred + value[node_of_row]
        frames.append(pd.DataFrame({
            "tree": t, "node": np.arange(n_nodes), "feature": feat_arr, "threshold": np.array(thr_of),
            "left": np.array(left_of), "right": np.array(right_of), "default_left": np.array(dl_of), "value": value,
        }))
        if track_loss:
            losses.append(float(np.mean((y - pred) ** 2)))
    nodes = pd.concat(frames, ignore_index=True).astype(
        {"tree": "int32", "node": "int32", "feature": "int32", "threshold": "float64", "left": "int32",
         "right": "int32", "default_left": "bool", "value": "float64"}
    )
    return nodes, pred, losses


def predict(nodes: pd.DataFrame, X: np.ndarray) -> np.ndarray:
    """Sum of tree outputs, tree by tree in order, for the rows of ``X``."""
    X = np.asarray(X, dtype=np.float64)
    n = X.shape[0]
    nodes = nodes.sort_values(["tree", "node"])
    out = np.zeros(n)
    for _, t in nodes.groupby("tree", sort=True):
        feat = t["feature"].to_numpy()
        thr = t["threshold"].to_numpy()
        left = t["left"].to_numpy()
        right = t["right"].to_numpy()
        dl = t["default_left"].to_numpy()
        val = t["value"].to_numpy()
        node = np.zeros(n, dtype=np.int64)
        while True:
            f = feat[node]
            inner = f >= 0
            if not inner.any():
                break
            rows = np.nonzero(inner)[0]
            x = X[rows, f[rows]]
            nd = node[rows]
            go_left = np.where(np.isnan(x), dl[nd], x < thr[nd])
            node[rows] = np.where(go_left, left[nd], right[nd])
        out = out + val[node]
    return out
