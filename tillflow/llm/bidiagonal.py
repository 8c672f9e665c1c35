"""Leading singular values and right singular vectors of a small square matrix, by qd transforms.

Householder reflections make the matrix bidiagonal. Shifted quotient-difference transforms
(dqds) shrink its off-diagonal to nothing without ever subtracting, which keeps even small singular
values accurate. Twisted factorisations then give each vector directly.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = 1e-290


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit ``v`` such that reflecting ``x`` at its plane leaves only a first entry, and that entry."""
    v = x.copy()
    length = float(np.linalg.norm(x))
    first = -length if x[0] > 0 else length
    v[0] -= first
    size = float(np.linalg.norm(v))
    return (v / size if size else v), first


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor ``v`` with matrix = u @ bidiagonal @ v.T for some orthogonal u."""
    m = np.array(matrix, float)
    n = len(m)
    right = np.eye(n)
    diagonal, above = np.zeros(n), np.zeros(max(n - 1, 0))
    for k in range(n):
        v, diagonal[k] = _reflector(m[k:, k])
        m[k:, k + 1:] -= 2 * np.outer(v, v @ m[k:, k + 1:])
        if k < n - 1:
            v, above[k] = _reflector(m[k, k + 1:])
            m[k + 1:, k + 1:] -= 2 * np.outer(m[k + 1:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return diagonal, above, right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One qd transform, or None if ``shift`` exceeds the smallest squared singular value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        top = max(d + off, _TINY)
        ratio = q[k + 1] / top
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _below_all(q: list[float], e: list[float]) -> float:
    """A bound no greater than the smallest squared singular value: one over the trace of the inverse."""
    if min(q) <= _TINY:
        return 0.0
    term = total = 1 / q[0]
    for k, off in enumerate(e):
        term = (1 + off * term) / q[k + 1]
        total += term
    return (1 - 8 * len(q) * _EPS) / total


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling."""
    found, tolerance = [], (10 * _EPS) ** 2
    floor = _EPS**2 * float((diagonal**2).sum() + (above**2).sum())
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)] if len(diagonal) else []
    while blocks:
        q, e, shift = blocks.pop()
        cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= tolerance * max(shift, floor)), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], shift), (q[cut + 1:], e[cut + 1:], shift)]
        elif not e:
            found.append(shift + q[0])
        else:
            safe = _below_all(q, e)
            guess = q[-1] + e[-1] - (q[-2] * e[-1]) ** 0.5
            for step in (max(guess, safe), safe, 0.0):
                moved = _shifted(q, e, step)
                if moved:
                    blocks.append((*moved, shift + step))
                    break
    return np.sort(np.array(found))[::-1]


def _twisted(d: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both triangular factors of l d l.T - value, and how far each place to join them is from singular.

    ``low`` is the subdiagonal of the unit lower bidiagonal l.
    """
    n = len(d)
    down, up = np.zeros(n), np.zeros(n)
    first, second = np.zeros(n - 1), np.zeros(n - 1)
    down[0], up[-1] = -value, d[-1] - value

    def sound(x: float) -> float:
        return x if abs(x) > _TINY else _TINY

    for k in range(n - 1):
        first[k] = d[k] * low[k] / sound(down[k] + d[k])
        down[k + 1] = first[k] * low[k] * down[k] - value
    for k in range(n - 2, -1, -1):
        below = sound(up[k + 1])
        ratio = d[k] / sound(d[k] * low[k] ** 2 + below)
        second[k] = low[k] * ratio
        up[k] = below * ratio - value
    return first, second, down + up + value


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Columns: unit right singular vectors of a bidiagonal matrix for its squared singular ``values`` (falling).

    Vectors of values that nearly agree are made orthogonal; each is then joined where it adds a new direction.
    """
    scale = max(float(np.abs(diagonal).max(initial=0)), float(np.abs(above).max(initial=0)), _TINY)
    a = np.where(np.abs(diagonal) > _EPS * scale * 1e-3, diagonal, _EPS * scale * 1e-3)
    d, low = a**2, above / a[:-1]
    n, out = len(a), np.zeros((len(a), len(values)))
    for j, value in enumerate(values):
        first, second, gap = _twisted(d, low, float(value))
        near = out[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * value]
        best = 0.0
        for r in np.argsort(np.abs(gap), kind="stable"):
            z = np.zeros(n)
            z[r] = 1
            for k in range(r - 1, -1, -1):
                z[k] = -first[k] * z[k + 1]
            for k in range(r, n - 1):
                z[k + 1] = -second[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            size = float(np.linalg.norm(z))
            if size > best:
                best, out[:, j] = size, z / size
            if best > 0.1:
                break
    return out


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``most`` squared singular values above rounding error, and their right vectors as columns."""
    diagonal, above, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, above)
    values = values[:most][values[:most] > values.sum() * len(values) * _EPS]
    return values, right @ right_vectors(diagonal, above, values)
