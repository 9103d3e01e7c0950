"""A minimal acyclic transducer from words to token ids, read in place from a file.

Words that end alike share their last states, so each state stands for one set
of endings.  Every arc also carries how many words sort before those it leads
to; summed along a path, this numbers the words, and the number finds the
word's ids in a table.  The file is memory-mapped: all worker processes of a
machine share one copy.
"""

from __future__ import annotations

import mmap
from array import array
from itertools import groupby



def build(words: dict[bytes, list[int]]) -> bytes:
    """The transducer of these words as one block of bytes."""
    states: dict[tuple, int] = {}
    arcs: list[tuple] = []
    sizes: list[int] = []

    def state(endings: list[bytes], depth: int) -> int:
        final = len(endings[0]) == depth if endings else False
        longer = endings[final:]
        out = tuple((label, state(list(same), depth + 1)) for label, same in groupby(longer, key=lambda w: w[depth]))
        known = states.get((final, out))
        if known is None:
            known = states[final, out] = len(arcs)
            arcs.append((final, out))
            sizes.append(len(endings))
        return known

    ordered = sorted(words)
    root = state(ordered, 0)
    first, target, before, labels, finals = array("i", [0]), array("i"), array("i"), bytearray(), bytearray()
    for final, out in arcs:
        passed = int(final)
        finals.append(final)
        for label, to in out:
            labels.append(label)
            target.append(to)
            before.append(passed)
            passed += sizes[to]
        first.append(len(target))
    starts, ids = array("i", [0]), array("i")
    for word in ordered:
        ids.extend(words[word])
        starts.append(len(ids))
    numbers = [first, target, before, starts, ids]
    head = array("i", [root, *map(len, numbers), len(finals), len(labels)])
    return b"".join([head.tobytes(), *(n.tobytes() for n in numbers), bytes(finals), bytes(labels)])


class Lexicon:
    """Looks words up in a file that holds the bytes of ``build``."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self._map)
        root, *lengths = view[:32].cast("i")
        at, parts = 32, []
        for length in lengths[:5]:
            parts.append(view[at : at + 4 * length].cast("i"))
            at += 4 * length
        self._root = root
        self._first, self._target, self._before, self._starts, self._ids = parts
        self._finals, self._labels = at, at + lengths[5]

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian 32-bit numbers, or None if it is not in the lexicon."""
        at, number, labels = self._root, 0, self._labels
        for i in range(len(word)):
            arc = self._map.find(word[i : i + 1], labels + self._first[at], labels + self._first[at + 1]) - labels
            if arc < 0:
                return None
            number += self._before[arc]
            at = self._target[arc]
        if not self._map[self._finals + at]:
            return None
        return self._ids[self._starts[number] : self._starts[number + 1]].tobytes()
