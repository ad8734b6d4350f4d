"""A small gated recurrent network that predicts the next symbol, in numpy.

Symbols are dealt over output classes: a symbol's chance is that of its class
times its chance within the class, so no step computes all symbols.  Texts
run side by side in lanes.  The state is carried from window to window, while
gradients stop at a window's edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Shape:
    """Numbers of symbols and classes.

    The first ``words`` symbols lie in classes of ``per_class``; each of the
    ``alone`` symbols after them is a class of its own.
    """

    words: int
    alone: int
    per_class: int = 64
    hidden: int = 16

    @property
    def word_classes(self) -> int:
        return -(-self.words // self.per_class)

    def arrays(self) -> dict[str, tuple[int, ...]]:
        """Shapes of the parameters.

        ``inputs`` has each symbol's share in the gates, ``carry`` the share
        of the last state; the others make class and word scores.
        """
        classes, h = self.word_classes + self.alone, self.hidden
        return {"inputs": (self.words + self.alone, 3 * h), "carry": (h, 3 * h), "classes": (h, classes),
                "class_bias": (classes,), "within": (self.word_classes, h, self.per_class),
                "within_bias": (self.word_classes, self.per_class)}


Parameters = dict[str, np.ndarray]


def first_parameters(shape: Shape, counts: np.ndarray) -> Parameters:
    """Parameters that predict every symbol as often as ``counts`` say, whatever came before."""
    rng = np.random.default_rng(11)
    made = {name: rng.normal(0, 0.1, size).astype(np.float32) for name, size in shape.arrays().items()}
    within = np.zeros(shape.word_classes * shape.per_class)
    within[:shape.words] = counts[:shape.words]
    within = within.reshape(-1, shape.per_class)
    made["within_bias"][:] = np.log(within + 1e-9)
    made["class_bias"][:] = np.log(np.append(within.sum(1), counts[shape.words:]) + 1e-9)
    made["classes"] *= 0
    made["within"] *= 0
    return made


def flat(parameters: Parameters) -> np.ndarray:
    return np.concatenate([p.ravel() for p in parameters.values()])


def unflat(values: np.ndarray, shape: Shape) -> Parameters:
    out, at = {}, 0
    for name, size in shape.arrays().items():
        out[name] = values[at:at + int(np.prod(size))].reshape(size).astype(np.float32)
        at += out[name].size
    return out


def windows(texts: Sequence[np.ndarray], lanes: int, steps: int
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(before, target, text)`` of window after window, each with one row for each step.

    Every text stays in one lane; the longest goes to the emptiest lane first.
    ``before`` is the symbol before, 0 at a text's start; ``text`` is the
    position of the text, -1 where a lane has ended.  Lanes end from the right,
    and those that ended before a window are left out of it.
    """
    loads, dealt = np.zeros(min(lanes, len(texts)), np.int64), [[] for _ in range(min(lanes, len(texts)))]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        lane = int(loads.argmin())
        dealt[lane].append(i)
        loads[lane] += len(texts[i])
    order = np.argsort(-loads, kind="stable")
    streams = [(np.concatenate([texts[i] for i in dealt[lane]]),
                np.repeat(dealt[lane], [len(texts[i]) for i in dealt[lane]])) for lane in order]
    loads = loads[order]
    last = np.zeros(len(order), np.int64)
    for at in range(0, int(loads.max(initial=0)), steps):
        n = int((loads > at).sum())
        target, text = np.zeros((steps, n), np.int64), np.full((steps, n), -1)
        for lane in range(n):
            some = streams[lane][0][at:at + steps]
            target[:len(some), lane] = some
            text[:len(some), lane] = streams[lane][1][at:at + steps]
        yield np.vstack([last[None, :n], target[:-1]]), target, text
        last = target[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """The network with its parameters, which ``train`` changes in place.

    ``squares`` adds up how much each parameter was changed before.
    """

    def __init__(self, shape: Shape, parameters: Parameters, squares: Parameters | None = None,
                 rate: float = 0.1):
        self.shape, self.p, self.rate = shape, parameters, rate
        self.squares = squares or {name: np.full(p.shape, 1e-6, np.float32) for name, p in parameters.items()}

    def _states(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """States after each step from the symbols before, and what made them.

        Symbol 0 before a step is a text's start and clears the state.
        """
        h, carry = self.shape.hidden, self.p["carry"]
        given = self.p["inputs"][before]
        fresh = (before != 0)[:, :, None].astype(np.float32)
        old, new, states = (np.empty((*before.shape, h), np.float32) for _ in range(3))
        turned = np.empty((*before.shape, 3 * h), np.float32)
        gates = given[:, :, :2 * h]
        for t in range(len(before)):
            np.multiply(state, fresh[t], out=old[t])
            np.matmul(old[t], carry, out=turned[t])
            gates[t] += turned[t, :, :2 * h]
            gates[t] = _sigmoid(gates[t])
            np.tanh(given[t, :, 2 * h:] + gates[t, :, h:] * turned[t, :, 2 * h:], out=new[t])
            state = np.add(old[t], gates[t, :, :h] * (new[t] - old[t]), out=states[t])
        return states, old, new, gates, turned[:, :, 2 * h:], fresh

    def _scores(self, states: np.ndarray, target: np.ndarray, gradients: Parameters | None = None
                ) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-chances of the targets, and what the states should change for higher ones."""
        s, learning = self.shape, gradients is not None
        place = np.where(target < s.words, target // s.per_class, target - s.words + s.word_classes)
        at = np.arange(len(target))

        # One row for each class and one column for each target: sums over classes are then fast.
        def softmax(logits, chosen, columns):
            logits -= logits.max(0)
            right = logits[chosen, columns]
            np.exp(logits, out=logits)
            total = logits.sum(0)
            if learning:  # logits become the gradient of the log-chance
                logits *= -1 / total
                logits[chosen, columns] += 1
            return right - np.log(total)

        logits = self.p["classes"].T @ states.T
        logits += self.p["class_bias"][:, None]
        out = softmax(logits, place, at)
        change = None
        if learning:
            gradients["classes"] = (logits @ states).T
            gradients["class_bias"] = logits.sum(1)
            change = logits.T @ self.p["classes"].T
        order = np.argsort(place.astype(np.int16), kind="stable")
        ends = np.searchsorted(place[order], np.arange(s.word_classes + 1))
        for k, (a, b) in enumerate(zip(ends, ends[1:])):
            if a < b:
                some = order[a:b]
                inner, weights = states[some], self.p["within"][k]
                logits = weights.T @ inner.T
                logits += self.p["within_bias"][k][:, None]
                out[some] += softmax(logits, target[some] % s.per_class, at[:b - a])
                if learning:
                    gradients["within"][k] = (logits @ inner).T
                    gradients["within_bias"][k] = logits.sum(1)
                    change[some] += logits.T @ weights.T
        return out, change

    def score(self, texts: Sequence[np.ndarray], lanes: int = 512, steps: int = 16) -> np.ndarray:
        """Natural log-chance of each text, a list of symbols; 0 begins and ends every text."""
        total, state = np.zeros(len(texts)), np.zeros((lanes, self.shape.hidden), np.float32)
        for before, target, text in windows(texts, lanes, steps):
            states, there = self._states(before, state[:before.shape[1]])[0], text >= 0
            state = states[-1]
            found, _ = self._scores(states[there], target[there])
            total += np.bincount(text[there], found, len(texts))
        return total

    def train(self, texts: Sequence[np.ndarray], lanes: int = 512, steps: int = 16,
              lane_symbols: int = 1000) -> None:
        """One pass over the texts, with a change of the parameters after every window.

        The texts are cut into lanes of one length, ``lane_symbols`` at least,
        so that every window holds many texts and none has the last word.
        """
        stream = np.concatenate([np.zeros(0, np.int64), *texts])
        pieces = np.array_split(stream, int(np.clip(len(stream) // lane_symbols, 1, lanes)))
        state = np.zeros((lanes, self.shape.hidden), np.float32)
        for before, target, text in windows(pieces, lanes, steps):
            state = self._learn(before, target, text >= 0, state[:before.shape[1]])

    def _learn(self, before, target, there, state) -> np.ndarray:
        h, carry = self.shape.hidden, self.p["carry"]
        states, old, new, gates, turned, fresh = self._states(before, state)
        open_, reset = gates[:, :, :h], gates[:, :, h:]
        gradients = {name: np.zeros_like(self.p[name]) for name in ("within", "within_bias")}
        wanted = np.zeros(states.shape, np.float32)
        wanted[there] = self._scores(states[there], target[there], gradients)[1]
        # How much a change of each gate, and of the new content, moves the state.
        by_open = (new - old) * open_ * (1 - open_)
        by_new = open_ * (1 - new * new)
        by_reset = by_new * turned * reset * (1 - reset)
        by_turned, stay = by_new * reset, 1 - open_
        given, back = (np.empty((*before.shape, 3 * h), np.float32) for _ in range(2))
        flow = np.zeros_like(states[0])
        for t in range(len(before) - 1, -1, -1):
            flow += wanted[t]
            wanted[t] = flow
            np.multiply(flow, by_open[t], out=back[t, :, :h])
            np.multiply(flow, by_reset[t], out=back[t, :, h:2 * h])
            np.multiply(flow, by_turned[t], out=back[t, :, 2 * h:])
            flow = (flow * stay[t] + back[t] @ carry.T) * fresh[t]
        given[:, :, :2 * h] = back[:, :, :2 * h]
        given[:, :, 2 * h:] = wanted * by_new
        gradients["carry"] = old.reshape(-1, h).T @ back.reshape(-1, 3 * h)
        self._step(gradients, before.ravel(), given.reshape(-1, 3 * h), before.size)
        return states[-1]

    def _step(self, gradients: Parameters, symbols: np.ndarray, given: np.ndarray, size: int) -> None:
        """Adagrad: the more a parameter has changed, the less it changes."""
        for name, gradient in gradients.items():
            self._move(self.p[name], self.squares[name], gradient / size, ...)
        # Few rows of the input table take part in a window.
        order = np.argsort(symbols, kind="stable")
        rows, first = np.unique(symbols[order], return_index=True)
        self._move(self.p["inputs"], self.squares["inputs"], np.add.reduceat(given[order], first) / size, rows)

    def _move(self, values, squares, gradient, rows) -> None:
        squares[rows] += gradient * gradient
        values[rows] += self.rate * gradient / np.sqrt(squares[rows])
