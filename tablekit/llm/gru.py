"""A small gated recurrent language model in numpy.

Words are numbered by frequency. The output softmax is factored: first the
word's class, a run of neighbouring numbers, then the word within its class.
Many documents run side by side in lanes, window by window; the state is
carried across windows and starts afresh with each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASS = 64  # words in a class, and classes
VOCABULARY = CLASS * CLASS
END, OTHER = 0, 1
HIDDEN = 32
FEW = 16  # classes with at most this many rows are multiplied in one stack
REPEATS = 5  # rows of words that occur at most this often are added one by one
BLOCK = 1 << 14  # numbers that are updated together, so that they stay in the cache
ONES = np.ones(CLASS, np.float32)


def initial(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters that predict each word by its frequency in ``counts``.

    Inputs and state have weights for the update gate, the reset gate and the
    candidate. The last row of the output weights is their bias.
    """
    rng = np.random.default_rng(0)
    share = np.log((counts + 0.5).reshape(CLASS, CLASS))
    total = np.logaddexp.reduce(share, axis=1)
    normal = lambda rows: rng.normal(0, 0.1, (rows, 3 * HIDDEN)).astype(np.float32)
    classes = np.zeros((HIDDEN + 1, CLASS), np.float32)
    members = np.zeros((CLASS, HIDDEN + 1, CLASS), np.float32)
    classes[HIDDEN], members[:, HIDDEN] = total - total.max(), share - total[:, None]
    return {"input": normal(VOCABULARY), "state": np.stack(np.split(normal(HIDDEN), 3, axis=1)),
            "classes": classes, "members": members}


def _in_range(x: np.ndarray) -> np.ndarray:
    """``x``, its rows shifted in place if their exponentials could overflow or vanish."""
    if max(x.max(), -x.min()) > 80:
        x -= x.max(1, keepdims=True)
    return x


def _error(x: np.ndarray, column: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Softmax of each row less one at its ``column``, times its ``weight``, in place."""
    np.exp(_in_range(x), out=x)
    x *= (weight / (x @ ONES))[:, None]
    x[np.arange(len(x)), column] -= weight
    return x


def _log_share(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax of each row at its ``column``; changes ``x``."""
    chosen = _in_range(x)[np.arange(len(x)), column]
    np.exp(x, out=x)
    return chosen - np.log(x @ ONES)


def _step(values: np.ndarray, past: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """Move ``values`` against the gradient, less where ``past`` ones were large."""
    values, past, gradient = values.reshape(-1), past.reshape(-1), gradient.reshape(-1)
    for start in range(0, len(values), BLOCK):
        part = slice(start, start + BLOCK)
        change = gradient[part] ** 2
        past[part] += change
        np.sqrt(past[part], out=change)
        change += 1e-6
        np.divide(gradient[part], change, out=change)
        change *= rate
        values[part] -= change


def _lanes(texts: list[np.ndarray], lanes: int, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows over ``texts`` laid end to end in up to ``lanes`` lanes of about
    equal length: the words to predict, the words before them, whether a text
    starts there, the text's number, each steps by lanes. The longest lanes come
    first; windows narrow as lanes end, and a lane's last window is filled with
    text number -1."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lanes = max(1, min(lanes, len(texts)))
    held: list[list[int]] = [[] for _ in range(lanes)]
    length = np.zeros(lanes, np.int64)
    for i in order:
        lane = int(length.argmin())
        held[lane].append(i)
        length[lane] += len(texts[i]) + 1
    held = [held[i] for i in np.argsort(-length, kind="stable")]
    length = np.sort(length)[::-1]
    target = np.full((lanes, -(-int(length[0]) // window) * window), END, np.int32)
    owner = np.full(target.shape, -1, np.int32)
    for lane, numbers in enumerate(held):
        at = 0
        for i in numbers:
            target[lane, at: at + len(texts[i])] = texts[i]
            owner[lane, at: at + len(texts[i]) + 1] = i
            at += len(texts[i]) + 1
    for start in range(0, target.shape[1], window):
        n = int(np.searchsorted(-length, -start))  # lanes longer than start
        part = slice(start, start + window)
        before = target[:n, max(0, start - 1): start + window - (start > 0)]
        if start == 0:
            before = np.concatenate([np.full((n, 1), END, np.int32), target[:n, : window - 1]], 1)
        else:
            before = target[:n, start - 1: start + window - 1]
        yield target[:n, part].T, before.T, (before == END).T, owner[:n, part].T


def _run(p: dict[str, np.ndarray], before: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple:
    """States after each step, and what backpropagation needs."""
    inputs = np.moveaxis(p["input"][before].reshape(*before.shape, 3, HIDDEN), 2, 0)
    gates, states = np.empty(inputs.shape, np.float32), np.empty((*before.shape, HIDDEN), np.float32)
    np.negative(inputs[:2], out=gates[:2])
    gates[2] = inputs[2]
    moved, goes_on, first = np.empty_like(gates), (~fresh).astype(np.float32)[..., None], h
    with np.errstate(over="ignore"):  # a closed gate: 1 / infinity
        for starts, on, u, x, state in zip(fresh.any(1).tolist(), goes_on, moved.swapaxes(0, 1),
                                           gates.swapaxes(0, 1), states):
            if starts:
                h = h * on
            np.matmul(h, p["state"], out=u)
            zr, c = x[:2], x[2]
            zr -= u[:2]
            np.exp(zr, out=zr)
            zr += 1
            np.reciprocal(zr, out=zr)
            np.multiply(zr[1], u[2], out=state)
            c += state
            np.tanh(c, out=c)
            np.subtract(c, h, out=state)
            state *= zr[0]
            state += h
            h = state
    return states, (first, goes_on, gates, moved[2])


def _run_back(p: dict[str, np.ndarray], back: np.ndarray, states: np.ndarray, fresh: np.ndarray,
              kept: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the state's weights and of each step's input, from those of
    the ``states``, which are changed."""
    first, goes_on, (z, r, c), u = kept
    was = np.concatenate([first[None], states[:-1]])
    was *= goes_on
    stays = 1 - z
    by_z = c - was
    by_z *= z
    by_z *= stays
    by_c = 1 - c * c
    by_c *= z
    by_r = 1 - r
    by_r *= r
    by_r *= u
    moved, candidate = np.empty((3, *states.shape), np.float32), np.empty_like(states)
    weights, later = np.ascontiguousarray(p["state"].swapaxes(1, 2)), np.zeros_like(first)
    starts = fresh.any(1).tolist()
    for t in range(len(states) - 1, -1, -1):
        d, dc, du = back[t], candidate[t], moved[:, t]
        d += later
        np.multiply(d, by_z[t], out=du[0])
        np.multiply(d, by_c[t], out=dc)
        np.multiply(dc, by_r[t], out=du[1])
        np.multiply(dc, r[t], out=du[2])
        later, reset, new = du @ weights
        later += reset
        later += new
        d *= stays[t]
        later += d
        if starts[t]:
            later *= goes_on[t]
    state = was.reshape(-1, HIDDEN).T @ moved.reshape(3, -1, HIDDEN)
    moved[2] = candidate
    return state, np.moveaxis(moved, 0, 2).reshape(-1, 3 * HIDDEN)


class _Classes:
    """Products of rows, sorted by the class ``of`` each, with matrices of their classes."""

    def __init__(self, of: np.ndarray):
        edges = np.searchsorted(of, np.arange(CLASS + 1))
        many = np.diff(edges) > FEW
        self.many = [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(many).tolist()]
        self.few = np.flatnonzero(~many[of])
        c = of[self.few]
        self.place = c * FEW + self.few - edges[c]

    def stack(self, rows: np.ndarray) -> np.ndarray:
        """The rows of small classes, filled up with zeros to ``FEW`` a class."""
        out = np.zeros((CLASS * FEW, rows.shape[1]), np.float32)
        out[self.place] = rows[self.few]
        return out.reshape(CLASS, FEW, -1)

    def times(self, rows: np.ndarray, stack: np.ndarray, matrices: np.ndarray) -> np.ndarray:
        """Each row times the matrix of its class."""
        out = np.empty((len(rows), matrices.shape[2]), np.float32)
        if len(self.few):
            out[self.few] = (stack @ matrices).reshape(-1, out.shape[1])[self.place]
        for c, part in self.many:
            np.matmul(rows[part], matrices[c], out=out[part])
        return out

    def products(self, rows: np.ndarray, stack: np.ndarray, others: np.ndarray,
                 other_stack: np.ndarray) -> np.ndarray:
        """For each class its ``rows``, transposed, times its ``others``."""
        out = stack.swapaxes(1, 2) @ other_stack
        for c, part in self.many:
            np.matmul(rows[part].T, others[part], out=out[c])
        return out


def _by_class(words: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``words`` by class, and in that order the words and the
    states with a one for the bias."""
    order = np.argsort((words // CLASS).astype(np.uint8), kind="stable")
    rows = np.ones((len(words), HIDDEN + 1), np.float32)
    rows[:, :HIDDEN] = states.reshape(-1, HIDDEN)[order]
    return order, words[order], rows


def _sum_by_word(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words`` and the sums of their ``rows``."""
    order = np.argsort(words.astype(np.int16), kind="stable")
    words = words[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    size = np.diff(first, append=len(words))
    sums = rows[order[first]]
    for k in range(1, REPEATS):
        more = np.flatnonzero((size > k) & (size <= REPEATS))
        sums[more] += rows[order[first[more] + k]]
    many = np.flatnonzero(size > REPEATS)
    holds = np.zeros((len(many), len(words)), np.float32)
    for row, start, n in zip(holds, first[many].tolist(), size[many].tolist()):
        row[order[start: start + n]] = 1
    sums[many] = holds @ rows
    return words[first], sums


def log_likelihood(p: dict[str, np.ndarray], texts: list[np.ndarray], lanes: int = 512,
                   window: int = 16) -> np.ndarray:
    """Natural log-probability of each text, its end included."""
    out = np.zeros(len(texts))
    h = np.zeros((lanes, HIDDEN), np.float32)
    for target, before, fresh, owner in _lanes(texts, lanes, window) if texts else ():
        states, _ = _run(p, before, fresh, h[: target.shape[1]])
        h = states[-1]
        order, words, rows = _by_class(target.ravel(), states)
        found = _log_share(rows @ p["classes"], words // CLASS)
        classes = _Classes(words // CLASS)
        found += _log_share(classes.times(rows, classes.stack(rows), p["members"]), words % CLASS)
        text = owner.ravel()[order]
        used = text >= 0
        out += np.bincount(text[used], found[used], len(texts))
    return out


def train(p: dict[str, np.ndarray], texts: list[np.ndarray], past: dict[str, np.ndarray], *,
          lanes: int = 64, window: int = 16, rate: float = 0.05) -> None:
    """One pass of truncated backpropagation over ``texts``, changing ``p`` in
    place; ``past`` keeps the squared gradients that scale the steps."""
    h = np.zeros((lanes, HIDDEN), np.float32)
    for target, before, fresh, owner in _lanes(texts, lanes, window) if texts else ():
        states, kept = _run(p, before, fresh, h[: target.shape[1]])
        h = states[-1]
        order, words, rows = _by_class(target.ravel(), states)
        weight = (owner.ravel()[order] >= 0).astype(np.float32)
        weight /= max(1, weight.sum())
        error = _error(rows @ p["classes"], words // CLASS, weight)
        back = error @ p["classes"][:HIDDEN].T
        _step(p["classes"], past["classes"], rows.T @ error, rate)
        classes, members = _Classes(words // CLASS), p["members"]
        stack = classes.stack(rows)
        error = _error(classes.times(rows, stack, members), words % CLASS, weight)
        errors = classes.stack(error)
        back += classes.times(error, errors, members[:, :HIDDEN].swapaxes(1, 2))
        _step(members, past["members"], classes.products(rows, stack, error, errors), rate)
        by_state = np.empty_like(states)
        by_state.reshape(-1, HIDDEN)[order] = back
        state, by_step = _run_back(p, by_state, states, fresh, kept)
        _step(p["state"], past["state"], state, rate)
        # words that this window lacks have no gradient
        seen, by_word = _sum_by_word(before.ravel(), by_step)
        values, squares = p["input"][seen], past["input"][seen]
        _step(values, squares, by_word, rate)
        p["input"][seen], past["input"][seen] = values, squares
