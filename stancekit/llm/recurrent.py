"""A gated recurrent network over words, with a class-factored softmax, in numpy.

Texts are laid out in lanes, several after one another in each, and all lanes
move through windows of ``WINDOW`` words together.  The state is carried from
window to window and cleared where a text begins, so the probability of a word
depends on all of its text before it.  Training cuts only the gradient at the
window's begin (truncated backpropagation).
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN, LANES, WINDOW = 16, 256, 32
#: Lanes for texts that are only scored, each by itself, so that their number changes no result.
SCORED_LANES = 512
#: Words in a class of the output; the first two classes hold one outcome each, a rare word and the end.
CLASS_WORDS = 64
RARE, END = 0, 1
_RATE, _DECAY = 0.01, (0.9, 0.99)

Weights = dict[str, np.ndarray]


def initial(counts: np.ndarray) -> Weights:
    """Weights that give each outcome its share of ``counts``, whatever came before; outcomes 0 and 1 are RARE and END."""
    rng = np.random.default_rng(3)
    words = len(counts) - 2
    classes = 2 + -(-words // CLASS_WORDS)
    share = np.zeros((classes, CLASS_WORDS))
    share[:2, 0] = counts[:2]
    share[2:].flat[:words] = counts[2:]
    total = np.maximum(share.sum(axis=1), 0.5)
    with np.errstate(divide="ignore"):
        within = np.log(share / total[:, None])
    within[:2, 0] = 0
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {
        "input": small(len(counts), 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "class": small(HIDDEN, classes) * 0,
        "class_bias": np.log(total / total.sum()).astype(np.float32),
        "word": np.zeros((classes, HIDDEN, CLASS_WORDS), np.float32),
        "word_bias": np.maximum(within, -30).astype(np.float32),
    }


def _class_and_place(outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.where(outcomes < 2, outcomes, (outcomes - 2) // CLASS_WORDS + 2), np.where(outcomes < 2, 0, (outcomes - 2) % CLASS_WORDS)


def _softmax(logits: np.ndarray, target: np.ndarray, learn: bool) -> np.ndarray:
    """Log-probability of each column's target; ``logits`` become the gradient of the negative sum if ``learn``.

    Columns are what numpy reduces many at a time.
    """
    column = np.arange(len(target))
    logits -= logits.max(axis=0)
    own = logits[target, column]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if learn:
        logits /= total
        logits[target, column] -= 1
    return own - np.log(total)


def _outputs(w: Weights, state: np.ndarray, outcomes: np.ndarray, grads: Weights | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each outcome after its state, and the gradient for the states if ``grads`` is to be filled."""
    kind, place = _class_and_place(outcomes)
    order = np.argsort(kind.astype(np.int16), kind="stable")
    state, kind, place = state[order], kind[order], place[order]
    logits = w["class"].T @ state.T
    logits += w["class_bias"][:, None]
    found = _softmax(logits, kind, grads is not None)
    back = None
    if grads is not None:
        grads["class"], grads["class_bias"], back = (logits @ state).T, logits.sum(axis=1), logits.T @ w["class"].T
        grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
    cuts = np.searchsorted(kind, np.arange(2, len(w["class_bias"]) + 1))
    for c, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist()), 2):
        if a == b:
            continue
        logits = w["word"][c].T @ state[a:b].T
        logits += w["word_bias"][c][:, None]
        found[a:b] += _softmax(logits, place[a:b], grads is not None)
        if grads is not None:
            grads["word"][c], grads["word_bias"][c] = (logits @ state[a:b]).T, logits.sum(axis=1)
            back[a:b] += logits.T @ w["word"][c].T
    first = np.empty_like(order)
    first[order] = np.arange(len(order))
    return found[first], None if back is None else back[first]


def _step(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gates (update, reset), candidate and the state's part in all three for one word of each lane.

    What ``x`` and ``u`` add to the gates is halved already.
    """
    own = h @ u
    gates = x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN]
    np.tanh(gates, out=gates)
    gates *= np.float32(0.5)
    gates += np.float32(0.5)
    new = gates[:, HIDDEN:] * own[:, 2 * HIDDEN :]
    new += x[:, 2 * HIDDEN :]
    return gates, np.tanh(new, out=new), own


def _lanes(lengths: np.ndarray, most: int) -> tuple[list[list[int]], np.ndarray]:
    """Texts dealt to lanes of about the same length, the longest lane first."""
    lanes = [(0, i, []) for i in range(min(most, len(lengths)))]
    for text in np.argsort(-lengths, kind="stable").tolist():
        total, i, own = lanes[0]
        own.append(text)
        heapq.heapreplace(lanes, (total + int(lengths[text]), i, own))
    lanes.sort(reverse=True)
    return [own for *_, own in lanes], np.array([total for total, *_ in lanes])


class Network:
    """Scores texts, and learns from them, given as outcomes one after another that each end with END."""

    def __init__(self, weights: Weights):
        self.weights = {k: v.copy() for k, v in weights.items()}
        self._mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self._square = {k: np.zeros_like(v) for k, v in weights.items()}
        self._steps = 0

    def run(self, outcomes: np.ndarray, ends: np.ndarray, learn: bool = False) -> np.ndarray:
        """Natural log-probability of each text, under the weights at the time that it is read."""
        if not len(ends):
            return np.zeros(0)
        starts = np.concatenate(([0], ends[:-1]))
        lanes, totals = _lanes(ends - starts, LANES if learn else SCORED_LANES)
        where = np.zeros((totals[0], len(lanes)), np.int64)
        for i, own in enumerate(lanes):
            where[: totals[i], i] = np.concatenate([np.arange(starts[t], ends[t]) for t in own])
        first = np.zeros(len(outcomes), bool)
        first[starts] = True
        found = np.zeros(len(outcomes), np.float32)
        h = np.zeros((len(lanes), HIDDEN), np.float32)
        for t in range(0, int(totals[0]), WINDOW):
            live = int(np.searchsorted(-totals, -t, side="left"))  # lanes that have words left
            stop = min(t + WINDOW, int(totals[live - 1]))
            # The shortest lane sets the window's end; the rest of the others follows in windows of their own.
            while t < stop:
                at = where[t:stop, :live]
                found[at], h = self._window(outcomes[at], first[at], h[:live], learn)
                t = stop
                live = int(np.searchsorted(-totals, -t, side="left"))
                stop = min(stop - stop % WINDOW + WINDOW if stop % WINDOW else stop, int(totals[live - 1])) if live else t
        return np.add.reduceat(found.astype(np.float64), starts)

    def _window(self, x: np.ndarray, first: np.ndarray, h: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
        w, (steps, lanes) = self.weights, x.shape
        inputs, keep = w["input"][x], (~first).astype(np.float32)[:, :, None]
        before = np.empty((steps, lanes, HIDDEN), np.float32)
        halved = np.repeat(np.float32([0.5, 0.5, 1]), HIDDEN)
        inputs *= halved
        state, trace = w["state"] * halved, []
        for t in range(steps):
            before[t] = h = h * keep[t]
            gates, new, own = _step(inputs[t], h, state)
            if learn:
                trace.append((gates, new, own))
            h = h + gates[:, :HIDDEN] * (new - h)
        grads: Weights | None = {} if learn else None
        found, back = _outputs(w, before.reshape(-1, HIDDEN), x.reshape(-1), grads)
        if learn:
            self._learn(x, before, keep, trace, back.reshape(before.shape), grads)
        return found.reshape(x.shape), h

    def _learn(self, x, before, keep, trace, back, grads) -> None:
        u = self.weights["state"].T.copy()
        gates, new, own = (np.stack(part) for part in zip(*trace))
        update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        # What the state's gradient is multiplied by on its way to each gate, for all words at once.
        to_new = update * (1 - new * new)
        to_both = np.concatenate(((new - before) * update * (1 - update), to_new * own[..., 2 * HIDDEN :] * reset * (1 - reset)), axis=2)
        factors = np.concatenate((to_both, to_new * reset), axis=2).reshape(*x.shape, 3, HIDDEN)
        stay = (1 - update) * keep
        back *= keep
        into_state, into_input = np.empty((*x.shape, 3 * HIDDEN), np.float32), np.empty((*x.shape, 3 * HIDDEN), np.float32)
        dh = np.zeros_like(before[0])
        through = np.empty_like(before)
        for t in range(len(x) - 1, -1, -1):
            through[t] = dh
            np.multiply(factors[t], dh[:, None, :], out=into_state[t].reshape(-1, 3, HIDDEN))
            dh = dh * stay[t] + (into_state[t] @ u) * keep[t] + back[t]
        into_input[..., : 2 * HIDDEN] = into_state[..., : 2 * HIDDEN]
        into_input[..., 2 * HIDDEN :] = through * to_new
        grads["state"] = before.reshape(-1, HIDDEN).T @ into_state.reshape(-1, 3 * HIDDEN)
        order = np.argsort(x, axis=None)
        words, cut = np.unique(x.reshape(-1)[order], return_index=True)
        grads["input"] = np.zeros_like(self.weights["input"])
        grads["input"][words] = np.add.reduceat(into_input.reshape(-1, 3 * HIDDEN)[order], cut, axis=0)
        self._steps += 1
        a, b = _DECAY
        rate = np.float32(_RATE * np.sqrt(1 - b**self._steps) / (1 - a**self._steps) / (1 + self._steps / 1000) ** 0.5)
        for name, grad in grads.items():
            # In place, since new arrays of this size would take most of the time.
            mean, square = self._mean[name], self._square[name]
            grad *= np.float32(1 / x.size)
            mean *= np.float32(a)
            mean += grad * np.float32(1 - a)
            np.square(grad, out=grad)
            grad *= np.float32(1 - b)
            square *= np.float32(b)
            square += grad
            np.sqrt(square, out=grad)
            grad += np.float32(1e-6)
            np.divide(mean, grad, out=grad)
            grad *= rate
            self.weights[name] -= grad
