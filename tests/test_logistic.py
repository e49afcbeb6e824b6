"""The reported logistic coefficients against a brute-force proximal-gradient solve of
the same objective."""

import numpy as np

from hookline.plans import study


def _fista(A, y, w, iters=400000):
    L = np.linalg.norm(A, 2) ** 2 * w.max() / 4 + 0.5
    step = 1 / L

    def grad(th):
        p = 1 / (1 + np.exp(-(A @ th)))
        g = A.T @ (w * (p - y))
        g[1:] += 0.5 * th[1:]
        return g

    def obj(th):
        z = A @ th
        return (np.sum(w * (np.logaddexp(0, z) - y * z)) + 0.25 * th[1:] @ th[1:]
                + 0.5 * np.abs(th[1:]).sum())

    th = np.zeros(A.shape[1])
    yk, tk = th.copy(), 1.0
    for _ in range(iters):
        nxt = yk - step * grad(yk)
        nxt[1:] = np.sign(nxt[1:]) * np.maximum(np.abs(nxt[1:]) - 0.5 * step, 0)
        if obj(nxt) > obj(th):
            yk, tk = th.copy(), 1.0
            continue
        tn = (1 + np.sqrt(1 + 4 * tk * tk)) / 2
        yk = nxt + (tk - 1) / tn * (nxt - th)
        th, tk = nxt, tn
    return th, obj


def test_coefficients_match_optimum(spark, small):
    train, _ = study._list_folds(spark, small)
    rows = train.select("label", "features").collect()
    X = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows], float)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    A = np.hstack([np.ones((n, 1)), X])
    best, obj = _fista(A, y, w)
    got = np.array([r["coefficient"] for r in study.fit_logistic(spark, small).orderBy("position").collect()])
    assert obj(got) <= obj(best) * (1 + 1e-6)
    diff = np.abs(got - best)
    assert np.all((diff <= 1e-3 * np.abs(best)) | (diff <= 1e-4))
