"""Whitened embeddings: uncorrelated components of unit variance, strongest first.

The components are eigenvectors of the vectors' covariance, found by a block
Jacobi-Davidson method. The covariance matrix is never formed. Each product
with it is one pass over the table, in which every task multiplies its own
centred vectors. A step takes the best approximations that the search space
holds (Rayleigh-Ritz), locks those whose residual has reached double
precision, and widens the space by the solutions of projected correction
equations. An inner MINRES solves these for all open components at once, so
one pass serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import whole_rows, written
from tradelens.llm.vectors import matrix, total

_EPS = np.finfo(float).eps


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, by ``steps`` products for all."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    norm = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), over(right, np.broadcast_to(norm, right.shape))
    far, near, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, beta = norm, np.zeros_like(norm)
    c0 = c1 = np.ones_like(norm)
    s0 = s1 = np.zeros_like(norm)
    for _ in range(steps):
        image = product(now)
        alpha = (now * image).sum(0)
        after = image - alpha * now - beta * before
        grown = np.linalg.norm(after, axis=0)
        diagonal = c1 * alpha - c0 * s1 * beta
        length = np.hypot(diagonal, grown)
        c2, s2 = over(diagonal, length), over(grown, length)
        step = over(now - s0 * beta * far - (s1 * alpha + c0 * c1 * beta) * near, np.broadcast_to(length, now.shape))
        x += c2 * left * step
        left = -s2 * left
        before, now, beta = now, over(after, np.broadcast_to(grown, after.shape)), grown
        far, near, c0, c1, s0, s1 = near, step, c1, c2, s1, s2
    return x


def _new_directions(found: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal columns of ``known``."""
    old = np.hstack(known)
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        found = found - old @ (old.T @ found)
        left, sizes, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, sizes > 1e-8 * max(1.0, sizes.max(initial=0))][:, : len(old) - old.shape[1]]
    return found


def top_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, inner_steps: int = 6, most_rounds: int = 100, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors (columns) of a positive symmetric matrix.

    ``product`` multiplies the matrix with the columns of a ``size``-row array.
    Equal eigenvalues get any orthonormal vectors of their space.
    """
    wanted = min(wanted, size)
    widest = min(size, 3 * wanted + 16)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, wanted + 8))))[0]
    images = product(basis)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(most_rounds):
        gram = basis.T @ images
        theta, turn = np.linalg.eigh((gram + gram.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        missing = wanted - len(values)
        residual = images[:, :missing] - basis[:, :missing] * theta[:missing]
        residual -= locked @ (locked.T @ residual)
        scale = max(values[:1].sum(), theta[0], 0)
        good = np.linalg.norm(residual, axis=0) <= 8 * _EPS * np.sqrt(size) * scale
        full = locked.shape[1] + basis.shape[1] == size  # nothing is left to add: only rounding remains
        done = missing if full or good.all() else int(np.argmin(good))
        locked, values = np.hstack([locked, basis[:, :done]]), np.concatenate([values, theta[:done]])
        basis, images, residual, theta = basis[:, done:], images[:, done:], residual[:, done:], theta[done:]
        missing -= done
        if not missing:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]

        if basis.shape[1] + missing > widest:
            basis, images = basis[:, : missing + 8], images[:, : missing + 8]
        near = np.hstack([locked, basis[:, :missing]])

        def corrected(x: np.ndarray) -> np.ndarray:
            x = x - near @ (near.T @ x)
            y = product(x) - x * theta[:missing]
            return y - near @ (near.T @ y)

        added = _new_directions(minres(corrected, -residual, inner_steps), locked, basis)
        if not added.shape[1]:
            added = _new_directions(np.random.default_rng(len(values)).standard_normal((size, 1)), locked, basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise ArithmeticError(f"{missing} components have not reached double precision after {most_rounds} rounds")


class Whitening(NamedTuple):
    """``rows`` holds ``doc``, ``deviation`` and ``whitened``; the rest describes the fit."""

    rows: DataFrame
    n: int
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whiten(table: DataFrame, vector: str, components: int = 32, carry: Sequence[str] | None = None) -> Whitening | None:
    """Project each vector of whole numbers on the strongest components, each scaled to unit variance.

    ``whitened`` has one number per component. ``deviation`` is the squared
    length of n x - S, exactly, for a vector x, the number n of vectors and
    their sum S. ``identity_error`` is the largest entry of the whitened
    vectors' covariance minus the identity.

    Vectors must be equally long and without nulls. Repeated rows count as often
    as they occur. Directions without variance have no component, so equal
    vectors or a single one give empty lists. An empty table gives None.
    """
    rows = written(whole_rows(table, carry, x=table[vector].cast("array<long>")), "whitening-rows")
    facts = total(rows, "x", lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]))
    if facts is None:
        return None
    n, size = int(facts[1, 0]), facts.shape[1]
    # The mean is a whole part and a fraction; taking the whole part off first loses no digit.
    whole = np.array([int(s) // n for s in facts[0]], np.int64)
    rest = np.array([int(s) % n for s in facts[0]], np.int64)
    fraction = rest / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - fraction

    def product(q: np.ndarray) -> np.ndarray:
        return total(rows, "x", lambda x: (y := centred(x)).T @ (y @ q)) / n

    variance = float(total(rows, "x", lambda x: np.square(centred(x)).sum(keepdims=True)[0])[0]) / n
    values, vectors = top_eigenpairs(product, size, components) if variance else (np.zeros(0), np.zeros((size, 0)))
    kept = values > size * _EPS * variance
    values, scaled = values[kept], vectors[:, kept] / np.sqrt(values[kept])

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return np.vstack([w.T @ w, w.sum(0)])

    error = 0.0
    if len(values):
        sums = total(rows, "x", spread) / n
        error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(values))).max())

    @F.arrow_udf("struct<whitened: array<double>, squares: long, cross: long>")
    def project(x: pa.Array) -> pa.Array:
        x = matrix(x)
        w, gap = centred(x) @ scaled, x - whole
        offsets = pa.array(np.arange(len(x) + 1) * len(values), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(w.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array((gap * gap).sum(1)), pa.array(gap @ rest)], ["whitened", "squares", "cross"])

    def big(value: int | str) -> Column:
        return F.lit(str(value)).cast("decimal(38,0)") if isinstance(value, int) else F.col(value).cast("decimal(19,0)")

    own = sum(int(r) ** 2 for r in rest)
    deviation = (big(n * n) * big("p.squares") - big(2 * n) * big("p.cross") + big(own)).cast("decimal(38,0)")
    found = rows.select("doc", project("x").alias("p")).select("doc", deviation.alias("deviation"), "p.whitened")
    return Whitening(found, n, values, variance, error)
