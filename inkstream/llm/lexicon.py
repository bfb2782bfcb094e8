"""A word lexicon as a minimal acyclic transducer in flat arrays.

Words that end alike share the states of their ends.  Every arc carries the
number of words that sort before those it leads to, so the sum along a word's path
is the word's place in the sorted list.  Many words are looked up at once, one
byte per step.
"""

from __future__ import annotations

import numpy as np


def build(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compile distinct words in ascending order: arc keys (state * 256 + byte), targets, sums, final states.

    The start is state 0.  Arc keys ascend.
    """
    # States are lists of arcs [byte, target, words below]; an equal state is made once.
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []

    def frozen(final: bool, arcs: list) -> tuple[int, int]:
        key = (final, tuple(arcs))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key], int(final) + sum(n for _, _, n in arcs)

    path: list[list] = [[False, []]]
    last = b""
    for word in words:
        common = 0
        while common < min(len(last), len(word)) and last[common] == word[common]:
            common += 1
        for at in range(len(last), common, -1):
            path[at - 1][1].append((last[at - 1], *frozen(*path.pop())))
        path.extend([False, []] for _ in word[common:])
        path[len(word)][0] = True
        last = word
    for at in range(len(last), 0, -1):
        path[at - 1][1].append((last[at - 1], *frozen(*path.pop())))
    start, _ = frozen(*path[0])
    number = {start: 0}
    for state in range(len(states)):
        number.setdefault(state, len(number))
    keys, targets, sums = [], [], []
    final = np.zeros(len(states), dtype=np.int64)
    for state, (is_final, arcs) in enumerate(states):
        final[number[state]] = is_final
        before = int(is_final)
        for byte, target, below in arcs:
            keys.append(number[state] * 256 + byte)
            targets.append(number[target])
            sums.append(before)
            before += below
    order = np.argsort(np.array(keys, dtype=np.int64))
    return tuple(np.array(x, dtype=np.int64)[order] for x in (keys, targets, sums)) + (final,)


def find(
    lexicon: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """The places in the lexicon of the words data[start:end], or -1."""
    keys, targets, sums, final = lexicon
    place = np.full(len(start), -1, dtype=np.int64)
    if not len(keys):
        return place
    active, at = np.arange(len(start)), start.astype(np.int64)
    state, total = np.zeros(len(start), dtype=np.int64), np.zeros(len(start), dtype=np.int64)
    while len(active):
        done = at == end[active]
        place[active[done]] = np.where(final[state[done]] > 0, total[done], -1)
        active, at, state, total = (x[~done] for x in (active, at, state, total))
        key = state * 256 + data[at]
        arc = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        there = keys[arc] == key
        active, at, arc = active[there], at[there] + 1, arc[there]
        state, total = targets[arc], total[there] + sums[arc]
    return place
