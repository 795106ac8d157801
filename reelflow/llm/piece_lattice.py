"""Forward and backward recursions over the subword lattices of many words at once, in log space.

A word's lattice has a node before and after each character and an edge for every vocabulary piece
that matches there. Its forward value at the last node is the log probability of the word summed
over all segmentations. Words are laid out in one character array with a mark after each, so each
recursion step is a few array operations over all words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelflow.session import ship_by_value

ship_by_value(__name__)

WORD_START = "▁"
WORDS_AT_ONCE = 50_000
BYTES_AT_ONCE = 1_000_000


@dataclass
class Trie:
    """The vocabulary as a character trie in sorted arrays; pieces are numbered 0, 1, ..."""

    keys: np.ndarray
    child: np.ndarray
    piece: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: list[str]) -> Trie:
        edges: dict[int, int] = {}
        piece = [-1]
        for number, text in enumerate(pieces):
            node = 0
            for char in text:
                node = edges.setdefault(node << 21 | ord(char), len(piece))
                if node == len(piece):
                    piece.append(-1)
            piece[node] = number
        keys = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(keys)
        return cls(keys[order], np.fromiter(edges.values(), np.int64, len(edges))[order], np.array(piece), len(pieces))


class Lattice:
    """The lattices of ``words``. ``log_p`` has a value per piece and, last, one for a single byte, which
    spells characters that no piece covers."""

    def __init__(self, words: list[str], trie: Trie):
        text = "".join(WORD_START + w.replace("\0", "￿") + "\0" for w in words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        self.size = len(chars)
        self.last = np.flatnonzero(chars == 0)
        self.first = np.concatenate([[0], self.last[:-1] + 1]) if len(words) else self.last
        depth = np.arange(self.size) - np.repeat(self.first, self.last - self.first + 1)

        starts, ends, pieces = [], [], []
        at = np.flatnonzero(chars)
        covered = np.zeros(self.size, bool)
        node, length = np.zeros(len(at), np.int64), 0
        while len(at):
            key = node << 21 | chars[at + length]
            slot = np.minimum(np.searchsorted(trie.keys, key), len(trie.keys) - 1)
            found = trie.keys[slot] == key
            at, node, length = at[found], trie.child[slot[found]], length + 1
            piece = trie.piece[node]
            whole = piece >= 0
            if length == 1:
                covered[at[whole]] = True
            starts.append(at[whole])
            ends.append(at[whole] + length)
            pieces.append(piece[whole])
        spelled = np.flatnonzero((chars != 0) & ~covered)
        starts.append(spelled)
        ends.append(spelled + 1)
        pieces.append(np.full(len(spelled), trie.n_pieces))
        self.start, self.end, self.piece = map(np.concatenate, (starts, ends, pieces))
        code = chars[self.start]
        n_bytes = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        self.times = np.where(self.piece == trie.n_pieces, n_bytes, 1)
        self.depth = depth

    def _sweep(self, values: np.ndarray, log_p: np.ndarray, source: np.ndarray, target: np.ndarray, back: bool) -> None:
        """Fills ``values`` at the edges' targets from those at their sources, one depth after another."""
        level = self.depth[target]
        order = np.argsort((-level if back else level) * self.size + target, kind="stable")
        source, target, cost, level = source[order], target[order], log_p[order], level[order]
        new = np.flatnonzero(np.diff(target, prepend=-1))
        steps = np.flatnonzero(np.diff(level[new], prepend=-1))
        for lo, hi in zip(steps.tolist(), [*steps[1:].tolist(), len(new)]):
            a, b = new[lo], new[hi] if hi < len(new) else len(target)
            values[target[new[lo:hi]]] = np.logaddexp.reduceat(values[source[a:b]] + cost[a:b], new[lo:hi] - a)

    def forward(self, log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the words' marginal log probabilities, the forward value of every node)"""
        alpha = np.full(self.size, -np.inf)
        alpha[self.first] = 0.0
        self._sweep(alpha, log_p[self.piece] * self.times, self.start, self.end, False)
        return alpha[self.last], alpha

    def expected_uses(self, log_p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece (last: of a byte) when word i occurs ``counts[i]`` times."""
        total, alpha = self.forward(log_p)
        cost = log_p[self.piece] * self.times
        beta = np.full(self.size, -np.inf)
        beta[self.last] = 0.0
        self._sweep(beta, cost, self.end, self.start, True)
        word = np.searchsorted(self.last, self.start)
        uses = np.exp(alpha[self.start] + cost + beta[self.end] - total[word]) * counts[word] * self.times
        return np.bincount(self.piece, uses, minlength=len(log_p))


def batches(words: list[bytes]):
    """(positions, words as text) by length, so that words in one lattice array need as many steps.

    A batch ends at ``WORDS_AT_ONCE`` words or ``BYTES_AT_ONCE`` bytes; a longer word is a batch of its own.
    """
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    start = size = 0
    for k, i in enumerate(order):
        if k > start and (k - start == WORDS_AT_ONCE or size + len(words[i]) > BYTES_AT_ONCE):
            yield np.array(order[start:k]), [words[j].decode("utf-8") for j in order[start:k]]
            start, size = k, 0
        size += len(words[i])
    if order:
        yield np.array(order[start:]), [words[j].decode("utf-8") for j in order[start:]]


def word_log_probabilities(words: list[bytes], trie: Trie, log_p: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words))
    for own, texts in batches(words):
        out[own] = Lattice(texts, trie).forward(log_p)[0]
    return out
