"""Mean-variance frontier solver used inside ``applyInPandas`` tasks.

Spark gathers one universe's moments (n means and n*n covariances, bounded by the
universe's asset count) into a task; this module solves the small quadratic
programs there with NumPy: minimise w' S w subject to equality constraints
A w = b and box bounds lb <= w <= ub, by a primal active-set method started from
a feasible point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

TOL = 1e-11


def greedy_fill(order: np.ndarray, lb: np.ndarray, ub: np.ndarray) -> np.ndarray | None:
    """Feasible fully invested weights: start at ``lb``, fill assets in ``order`` up to ``ub``."""
    w = lb.astype(float).copy()
    rest = 1.0 - w.sum()
    if rest < -TOL:
        return None
    for i in order:
        add = min(ub[i] - w[i], rest)
        if add > 0:
            w[i] += add
            rest -= add
    return w if rest <= 1e-9 else None


def _multipliers(g: np.ndarray, A: np.ndarray, lower: list[int], upper: list[int]) -> tuple[np.ndarray, np.ndarray]:
    n = len(g)
    cols = [A.T]
    for i in lower:
        e = np.zeros((n, 1)); e[i] = 1.0; cols.append(e)
    for i in upper:
        e = np.zeros((n, 1)); e[i] = -1.0; cols.append(e)
    M = np.hstack(cols)
    sol, *_ = np.linalg.lstsq(M, g, rcond=None)
    k = A.shape[0]
    return sol[k:k + len(lower)], sol[k + len(lower):]


def solve_qp(S: np.ndarray, A: np.ndarray, b: np.ndarray, lb: np.ndarray, ub: np.ndarray,
             x0: np.ndarray) -> np.ndarray:
    """Primal active-set QP from feasible ``x0``, run until the optimality conditions hold.

    Steps of length zero at a vertex release and block the lowest-numbered bound, so
    the active set cannot cycle; a problem that still makes no progress raises.
    """
    n = len(x0)
    x = np.clip(x0.astype(float), lb, ub)
    lower = [i for i in range(n) if x[i] - lb[i] <= TOL]
    upper = [i for i in range(n) if ub[i] - x[i] <= TOL and i not in lower]
    stalled = 0
    while stalled <= 20 * n + 100:
        g = S @ x
        fixed = set(lower) | set(upper)
        free = [i for i in range(n) if i not in fixed]
        p = np.zeros(n)
        if free:
            Sf = S[np.ix_(free, free)]
            Af = A[:, free]
            k = A.shape[0]
            K = np.block([[Sf, Af.T], [Af, np.zeros((k, k))]])
            rhs = np.concatenate([-g[free], np.zeros(k)])
            try:
                sol = np.linalg.solve(K, rhs)
            except np.linalg.LinAlgError:
                sol = np.full(len(rhs), np.nan)
            if not np.allclose(K @ sol, rhs, rtol=1e-9, atol=1e-12 * max(np.max(np.abs(g)), 1e-300)):
                sol, *_ = np.linalg.lstsq(K, rhs, rcond=None)  # equalities that depend on each other
            p[free] = sol[: len(free)]
        if np.max(np.abs(p)) <= 1e-12:
            nu, mu = _multipliers(g, A, lower, upper)
            least = -1e-9 * max(float(np.max(np.abs(g))), 1e-300)
            bad = [(v, i, "l") for v, i in zip(nu, lower) if v < least] + [(v, i, "u") for v, i in zip(mu, upper) if v < least]
            if not bad:
                return x
            _, which, kind = min(bad, key=lambda t: t[1]) if stalled > n else min(bad)
            (lower if kind == "l" else upper).remove(which)
            continue
        alpha, block, bkind = 1.0, None, None
        for i in free:
            if p[i] < -1e-15:
                a = (lb[i] - x[i]) / p[i]
                if a < alpha:
                    alpha, block, bkind = a, i, "l"
            elif p[i] > 1e-15:
                a = (ub[i] - x[i]) / p[i]
                if a < alpha:
                    alpha, block, bkind = a, i, "u"
        stalled = stalled + 1 if alpha <= 1e-14 else 0
        x = np.clip(x + max(alpha, 0.0) * p, lb, ub)
        if block is not None:
            (lower if bkind == "l" else upper).append(block)
    raise ArithmeticError(f"no optimum reached for {n} assets")


def frontier(mean: np.ndarray, cov: np.ndarray, lb: np.ndarray, ub: np.ndarray,
             n_port: int = 50) -> list[np.ndarray]:
    """Minimum-variance weights at ``n_port`` targets from the min-variance return to the top return."""
    n = len(mean)
    ridge = 1e-12 * max(float(np.max(np.abs(np.diag(cov)))) if n else 0.0, 1e-300)
    S = np.nan_to_num(cov) + ridge * np.eye(n)
    ones = np.ones((1, n))
    w_hi = greedy_fill(np.argsort(-mean, kind="stable"), lb, ub)
    if w_hi is None:
        return []
    t_hi = float(mean @ w_hi)
    w = solve_qp(S, ones, np.array([1.0]), lb, ub, greedy_fill(np.arange(n), lb, ub))
    targets = np.linspace(float(mean @ w), t_hi, n_port)
    A = np.vstack([ones, mean.reshape(1, -1)])
    out = []
    for t in targets:
        # The last portfolio, moved towards the top one as far as the target asks, is feasible and nearly optimal.
        gap = t_hi - float(mean @ w)
        lam = min(max((t_hi - t) / gap, 0.0), 1.0) if gap > 0 else 0.0
        w = solve_qp(S, A, np.array([1.0, t]), lb, ub, lam * w + (1.0 - lam) * w_hi)
        out.append(w)
    return out


def frontier_group(pdf: pd.DataFrame, n_port: int, floor: float | None) -> pd.DataFrame:
    """One universe's moments (long rows asset_i, asset_j, cov, mean_i) -> frontier rows."""
    assets = sorted(pdf["asset_i"].unique())
    idx = {a: k for k, a in enumerate(assets)}
    n = len(assets)
    cov = np.zeros((n, n))
    for ai, aj, c in zip(pdf["asset_i"], pdf["asset_j"], pdf["cov"]):
        cov[idx[ai], idx[aj]] = np.nan if c is None else c
    mean = np.zeros(n)
    for ai, m in zip(pdf["asset_i"], pdf["mean_i"]):
        mean[idx[ai]] = m
    lb, ub = np.zeros(n), np.ones(n)
    if floor is not None:
        ub[:] = 1.0 - floor
        lb[0], ub[0] = floor, 1.0
    ports = frontier(mean, cov, lb, ub, n_port)
    uid = pdf["universe_id"].iloc[0]
    rows = []
    covz = np.nan_to_num(cov)
    for k, w in enumerate(ports, start=1):
        avg = float(mean @ w)
        sd = float(np.sqrt(max(w @ covz @ w, 0.0)))
        sr = avg / sd if sd > 0 else None
        for a in assets:
            rows.append((uid, k, a, float(w[idx[a]]), avg, sd, sr))
    out = pd.DataFrame(rows, columns=["universe_id", "eff_id", "asset", "weight", "avg_rtn", "sd_rtn", "sr"])
    if floor is not None:
        out["sel_asset"] = assets[0] if assets else None
        out["tgt_w"] = float(floor)
    return out
