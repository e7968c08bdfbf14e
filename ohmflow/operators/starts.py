"""Start values for circuit fits: the deepest valleys of each spectrum's error.

A circuit of branches in series is linear in one amplitude for each branch once
the branches' time constants and exponents, their shapes, are fixed. The error
therefore depends on the shapes alone, with the best amplitudes within their
bounds for each (variable projection, Golub and Pereyra 1973). A coarse grid
over the shapes shows its valleys, also those that a search from stored start
values never reaches, and a few steps lead down to their ends. Many spectra are
computed together.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from ohmflow.operators.circuits import Parallel, Series

TIME_STEPS, EXPONENT_STEPS = 8, 4
#: Exponents scanned for a model without bounds.
EXPONENTS = (0.3, 1.0)
#: Grid points computed at once, valleys followed for each spectrum, and steps down a valley.
GRID_BLOCK, VALLEYS, VALLEY_STEPS = 8_000, 3, 25
#: Decrease of the error, relative to it, that ends the way down a valley.
VALLEY_TOL = 1e-4
#: Valleys followed at once.
WALKED = 1024


def _power(s, a):
    """``s ** a`` for values on the positive imaginary axis."""
    return s.imag ** a * np.exp(0.5j * np.pi * a)


def _relaxation(s, t, a):
    """A resistor beside a constant phase element, with slopes by ``log(t)`` and ``a``."""
    log = np.log(s.imag * t) + 0.5j * np.pi
    z = 1 / (1 + np.exp(a * log.real) * np.exp(0.5j * np.pi * a))
    fall = z * z - z
    return z, [a * fall, log * fall]


def _constant_phase(s, t, a):
    z = _power(s, -a)
    return z, [-(np.log(s.imag) + 0.5j * np.pi) * z]


def _capacitive(s, t, a):
    z = 1 / (1 + s * t)
    return z, [z * z - z]


def _inductive(s, t, a):
    z = 1 / (1 + s * t)
    return 1 - z, [z - z * z]


# For the elements of a branch: its curve for jw, a time constant t and an exponent a with its slopes by
# those of log(t) and a that it has, and the elements' values for an amplitude x.
BRANCHES = {
    ("R",): (lambda s, t, a: (s * 0 + 1, []), lambda x, t, a: (x,)),
    ("L",): (lambda s, t, a: (s, []), lambda x, t, a: (x,)),
    ("C",): (lambda s, t, a: (1 / s, []), lambda x, t, a: (1 / x,)),
    ("CPE",): (_constant_phase, lambda x, t, a: (1 / x, a)),
    ("L", "R"): (_inductive, lambda x, t, a: (x * t, x)),
    ("R", "C"): (_capacitive, lambda x, t, a: (x, t / x)),
    ("R", "CPE"): (_relaxation, lambda x, t, a: (x, t ** a / x, a)),
}


def branches_of(circuit) -> list[tuple[str, ...]] | None:
    """The kinds of elements of each branch in series; None if one has no known shape."""
    parts = circuit.parts if isinstance(circuit, Series) else (circuit,)
    kinds = [tuple(getattr(e, "kind", "") for e in p.parts) if isinstance(p, Parallel) else (getattr(p, "kind", ""),) for p in parts]
    return kinds if all(k in BRANCHES for k in kinds) else None


def timed_branches(circuit) -> int:
    """How many branches in series have a time constant of their own."""
    return sum(isinstance(p, Parallel) for p in (circuit.parts if isinstance(circuit, Series) else (circuit,)))


def _solved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solutions of many small systems, which lie along the last axis; ``a`` and ``b`` are overwritten."""
    k = len(b)
    for i in range(k):
        b[i] /= a[i, i]
        a[i, i + 1:] /= a[i, i]
        for j in range(i + 1, k):
            a[j, i + 1:] -= a[j, i] * a[i, i + 1:]
            b[j] -= a[j, i] * b[i]
    for i in range(k - 2, -1, -1):
        b[i] -= (a[i, i + 1:] * b[i + 1:]).sum(0)
    return b


def bounded_solutions(gram: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray, releases: int = 0):
    """Least-squares amplitudes of many systems along the last axis, and which of them are held at a bound.

    Amplitudes out of bounds are held there and the others solved again. Then,
    up to ``releases`` times, those that the error pulls back inside are set free.
    """
    k, m = right.shape
    eye = np.eye(k)[:, :, None]
    held, x, todo = np.zeros((k, m), bool), np.zeros((k, m)), np.arange(m)
    for release in range(releases + 1):
        for _ in range(k + 1):
            at = held[:, todo]
            solved = _solved(np.where(at[:, None], eye, gram[:, :, todo] + 1e-12 * eye), np.where(at, x[:, todo], right[:, todo]))
            out = ~at & ((solved < low[:, todo]) | (solved > high[:, todo]))
            held[:, todo] |= out
            x[:, todo] = np.clip(solved, low[:, todo], high[:, todo])
            todo = todo[out.any(0)]
            if not todo.size:
                break
        if release < releases:
            slope = np.einsum("ijm,jm->im", gram, x) - right
            free = held & np.where(x <= low, slope < -1e-12, slope > 1e-12)
            todo = np.flatnonzero(free.any(0))
            held &= ~free
            if not todo.size:
                break
    return x, held


class Shapes:
    """The shape values of a circuit's branches and the bounds of their amplitudes."""

    def __init__(self, kinds: list[tuple[str, ...]], lower: np.ndarray, upper: np.ndarray, bounded: bool):
        self.kinds, self.owner, self.places, self.boxes, self.limits, self.exponents = kinds, [], [], [], [], []
        at = 0
        for i, kind in enumerate(kinds):
            n = len(kind) + ("CPE" in kind)
            low, high = lower[at:at + n], upper[at:at + n]
            at += n
            self.boxes.append((low, high))
            self.limits.append((low[-1], high[-1]) if "CPE" in kind else None)
            self.exponents.append(self.limits[-1] and (self.limits[-1] if bounded else EXPONENTS))
            place = [None, None]   # of the time constant's logarithm and of the exponent among the shape values
            for j, has in enumerate((len(kind) == 2, "CPE" in kind)):
                if has:
                    place[j] = len(self.owner)
                    self.owner.append(i)
            self.places.append(place)

    def of(self, values: np.ndarray, i: int) -> tuple:
        """Time constant and exponent of branch ``i`` for each row of shape values; 1 for one that it does not have."""
        time, exponent = self.places[i]
        return 1.0 if time is None else np.exp(values[:, time]), 1.0 if exponent is None else values[:, exponent]

    def from_params(self, p: np.ndarray) -> np.ndarray:
        """Shape values of rows of parameters."""
        out, at = np.empty((len(p), len(self.owner))), 0
        for kind, (time, exponent) in zip(self.kinds, self.places):
            first, second, last = p[:, at], p[:, min(at + 1, p.shape[1] - 1)], p[:, at + len(kind) + ("CPE" in kind) - 1]
            at += len(kind) + ("CPE" in kind)
            if exponent is not None:
                out[:, exponent] = last
            if time is not None:
                out[:, time] = np.log(first / second) if kind == ("L", "R") else np.log(first * second) / (last if exponent is not None else 1.0)
        return out

    def bounds(self, values: np.ndarray) -> np.ndarray:
        """Lowest and highest amplitude of each branch for each row of shape values."""
        out = np.empty((2, len(self.kinds), len(values)))
        for i, (kind, (low, high)) in enumerate(zip(self.kinds, self.boxes)):
            t, a = self.of(values, i)
            if kind in (("C",), ("CPE",)):
                out[0, i], out[1, i] = 1 / high[0], 1 / low[0]
            elif len(kind) == 1:
                out[0, i], out[1, i] = low[0], high[0]
            elif kind == ("L", "R"):
                out[0, i], out[1, i] = np.maximum(low[1], low[0] / t), np.minimum(high[1], high[0] / t)
            else:
                out[0, i], out[1, i] = np.maximum(low[0], t ** a / high[1]), np.minimum(high[0], t ** a / low[1])
        return out

    def params(self, values: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Parameters of the circuit for rows of shape values and their amplitudes."""
        own = [BRANCHES[kind][1](x[i], *self.of(values, i)) for i, kind in enumerate(self.kinds)]
        return np.stack([np.broadcast_to(v, len(values)) for of_branch in own for v in of_branch], 1)


def _products(curves: np.ndarray, z: np.ndarray):
    """Products of the curves of each spectrum with each other and with its impedances, for curves of length 1, and the lengths."""
    curves, data = curves.view(float), np.ascontiguousarray(z).view(float)
    gram, right = np.matmul(curves, curves.transpose(0, 2, 1)), np.matmul(curves, data[:, :, None])[:, :, 0]
    size = np.sqrt(np.maximum(np.einsum("bii->bi", gram), 1e-300))
    return gram / (size[:, :, None] * size[:, None]), right / size, size


def _scan(shapes: Shapes, omega: np.ndarray, z: np.ndarray, mask: np.ndarray):
    """Owners and shape values of the deepest valleys that a grid over the shapes shows for each spectrum."""
    b, s = len(omega), 1j * omega[:, None]
    first, last = np.where(mask > 0, omega, np.inf).min(1), np.where(mask > 0, omega, 0).max(1)
    times = np.linspace(np.log(0.1 / last), np.log(10 / first), TIME_STEPS, axis=1)
    curves, grids = [], []
    for kind, exponents in zip(shapes.kinds, shapes.exponents):
        own = list(product(range(TIME_STEPS) if len(kind) == 2 else [0], np.linspace(*exponents, EXPONENT_STEPS) if exponents else [1.0]))
        at, a = np.array([t for t, _ in own]), np.array([a for _, a in own])
        curves.append(np.broadcast_to(BRANCHES[kind][0](s, np.exp(times[:, at])[:, :, None], a[:, None])[0], (b, len(own), omega.shape[1])))
        grids.append((at, a))
    sizes = [len(a) for _, a in grids]
    gram, right, size = _products(np.concatenate(curves, 1) * mask[:, None], z)
    index = np.stack(np.meshgrid(*map(np.arange, sizes), indexing="ij")).reshape(len(sizes), -1)
    rows = index + np.cumsum([0, *sizes])[:-1, None]
    values = np.empty((b, rows.shape[1], len(shapes.owner)))
    for i, (time, exponent) in enumerate(shapes.places):
        at, a = (x[index[i]] for x in grids[i])
        if time is not None:
            values[:, :, time] = times[:, at]
        if exponent is not None:
            values[:, :, exponent] = a
    g = gram[:, rows[:, None], rows[None]].transpose(1, 2, 0, 3).reshape(len(rows), len(rows), -1)
    r, norm = (v[:, rows].transpose(1, 0, 2).reshape(len(rows), -1) for v in (right, size))
    low, high = shapes.bounds(values.reshape(-1, values.shape[2])) * norm
    x, _ = bounded_solutions(g, r, low, high)
    gain = np.einsum("im,im->m", x, np.einsum("ijm,jm->im", g, x) - 2 * r)
    # A valley is lower than its neighbours along every axis of the grid; of equal neighbours the first one counts.
    axes = [n for i, kind in enumerate(shapes.kinds) for n in ((TIME_STEPS,) if len(kind) == 2 else ()) + ((EXPONENT_STEPS,) if "CPE" in kind else ())]
    gain = np.where(np.isfinite(gain), gain, np.inf).reshape(b, *axes)
    valley = np.ones(gain.shape, bool)
    for axis in range(1, gain.ndim):
        g, v = np.moveaxis(gain, axis, 0), np.moveaxis(valley, axis, 0)
        v[1:] &= g[1:] < g[:-1]
        v[:-1] &= g[:-1] <= g[1:]
    gain = np.where(valley, gain, np.inf).reshape(b, -1)
    best = np.argsort(gain, axis=1, kind="stable")[:, :VALLEYS]
    owner, place = np.nonzero(np.isfinite(np.take_along_axis(gain, best, 1)))
    return owner, values[owner, best[owner, place]]


def _projected(shapes: Shapes, values: np.ndarray, omega: np.ndarray, z: np.ndarray, mask: np.ndarray, energy: np.ndarray):
    """Error with the best amplitudes, these, and the error's slopes and their products by the shape values."""
    k, s = len(shapes.kinds), 1j * omega
    curves = np.empty((len(values), k + len(shapes.owner), omega.shape[1]), complex)
    for i, kind in enumerate(shapes.kinds):
        t, a = (v if np.isscalar(v) else v[:, None] for v in shapes.of(values, i))
        curves[:, i], slopes = BRANCHES[kind][0](s, t, a)
        for place, slope in zip([p for p in shapes.places[i] if p is not None], slopes):
            curves[:, k + place] = slope
    curves *= mask[:, None]
    gram, right, size = _products(curves, z)
    low, high = shapes.bounds(values) * size[:, :k].T
    x, held = (v.T for v in bounded_solutions(gram[:, :k, :k].transpose(1, 2, 0), right[:, :k].T, low, high, releases=2))
    pull = np.matmul(gram[:, :, :k], x[:, :, None])[:, :, 0] - right
    error = energy + np.einsum("bi,bi->b", x, pull[:, :k] - right[:, :k])
    scale = (x / size[:, :k])[:, shapes.owner] * size[:, k:]
    across = np.where(held[:, None], 0.0, gram[:, k:, :k])
    inner = np.where(held[:, :, None] | held[:, None], 0.0, gram[:, :k, :k]) + (held[:, :, None] + 1e-12) * np.eye(k)
    products = gram[:, k:, k:] - np.matmul(across, np.linalg.solve(inner, across.transpose(0, 2, 1)))
    error = np.where((low <= high).all(0), error, np.inf)
    return error, x / size[:, :k], scale * pull[:, k:], scale[:, :, None] * scale[:, None] * products, scale ** 2


def _walk(shapes: Shapes, values: np.ndarray, spectra: tuple):
    """The ends of valleys as errors, shape values and amplitudes."""
    omega, mask = spectra[0], spectra[2]
    low, high = np.full(values.shape, -np.inf), np.full(values.shape, np.inf)
    for (time, exponent), limits in zip(shapes.places, shapes.limits):
        if time is not None:
            low[:, time] = np.log(1e-4 / np.where(mask > 0, omega, 0).max(1))
            high[:, time] = np.log(1e4 / np.where(mask > 0, omega, np.inf).min(1))
        if exponent is not None:
            low[:, exponent], high[:, exponent] = limits
    state = [values, *_projected(shapes, values, *spectra)]
    end, rows, damping, eye = [v.copy() for v in state[:3]], np.arange(len(values)), np.full(len(values), 1e-3), np.eye(values.shape[1])
    for _ in range(VALLEY_STEPS):
        at, error, _, slope, products, diagonal = state
        stopped = ((at <= low) & (slope > 0)) | ((at >= high) & (slope < 0))
        a = np.where(stopped[:, :, None] | stopped[:, None], 0.0, products) + (damping[:, None] * diagonal + 1e-12 * diagonal.max(1)[:, None] + 1e-300)[:, :, None] * eye
        step = np.linalg.solve(np.nan_to_num(a) + 1e-300 * eye, -np.nan_to_num(np.where(stopped, 0.0, slope))[:, :, None])[:, :, 0]
        moved = np.clip(at + np.clip(np.nan_to_num(step), -3, 3), low, high)
        after = [moved, *_projected(shapes, moved, *spectra)]
        better = after[1] < error
        done = (better & (error - after[1] < VALLEY_TOL * error)) | (~better & (damping > 1e3)) | (after[1] < 1e-13 * spectra[3])
        damping = np.where(better, damping / 5, damping * 8)
        state = [np.where(better.reshape(-1, *[1] * (old.ndim - 1)), new, old) for old, new in zip(state, after)]
        for kept, value in zip(end, state):
            kept[rows] = value
        if done.any():
            going = ~done
            rows, damping, low, high = rows[going], damping[going], low[going], high[going]
            state, spectra = [v[going] for v in state], tuple(v[going] for v in spectra)
        if not rows.size:
            break
    return end


def valley_ends(kinds, omega: np.ndarray, z: np.ndarray, mask: np.ndarray, lower, upper, bounded: bool, stored=()):
    """Owner, error and parameters at the end of each spectrum's deepest valleys.

    Each row of the matrices is a spectrum. ``stored`` may hold matrices of known
    parameters for every spectrum, whose valleys are followed too: an arc that is
    small beside the other branches has a valley too narrow for the grid.
    """
    shapes, found = Shapes(kinds, lower, upper, bounded), []
    grid = TIME_STEPS ** sum(len(k) == 2 for k in kinds) * EXPONENT_STEPS ** sum("CPE" in k for k in kinds)
    with np.errstate(all="ignore"):
        for at in range(0, len(z), max(1, GRID_BLOCK // grid)):
            part = slice(at, at + max(1, GRID_BLOCK // grid))
            owner, values = _scan(shapes, omega[part], z[part], mask[part])
            found.append((owner + at, values))
        found += [(np.arange(len(z)), shapes.from_params(p)) for p in stored]
        owner, values = (np.concatenate(v) for v in zip(*found))
        ends = []
        for at in range(0, len(owner), WALKED):
            own = owner[at:at + WALKED]
            n = int(mask[own].sum(1).max())
            data = z[own, :n]
            ends.append(_walk(shapes, values[at:at + WALKED], (omega[own, :n], data, mask[own, :n], (np.abs(data) ** 2).sum(1))))
        values, error, x = (np.concatenate(v) for v in zip(*((e[0], e[1], e[2]) for e in ends)))
        return owner, error, shapes.params(values, np.maximum(x, 1e-300).T)
