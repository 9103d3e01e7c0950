"""Patched frame-of-reference packing of token ids.

Ids are packed in blocks of ``BLOCK``.  A block subtracts its smallest id and
keeps the low bits of every difference, as many as 90% of them need.  The high
bits of the others go to an exception list behind the packed bits::

    smallest id (4 bytes), width (1), 0 (1), exceptions (2), packed low bits (BLOCK / 8 x width),
    position of each exception (2 each), its high bits (4 each)

All numbers are little-endian.  The last block is filled up with its smallest id.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
FITTING = 0.9
AT_ONCE = 256 * BLOCK
HEAD = np.dtype([("base", "<u4"), ("width", "u1"), ("zero", "u1"), ("exceptions", "<u2")])
LANES = np.arange(64)


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value; 64 values (last axis) become ``width`` words."""
    words = np.zeros((*values.shape[:-1], width + 1), np.uint64)
    for lane, bit in enumerate((LANES * width).tolist()):
        at, shift = divmod(bit, 64)
        words[..., at] |= values[..., lane] << np.uint64(shift)
        if shift + width > 64:
            words[..., at + 1] |= values[..., lane] >> np.uint64(64 - shift)
    return words[..., :width]


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack_bits``."""
    values = np.zeros((*words.shape[:-1], 64), np.uint64)
    for lane, bit in enumerate((LANES * width).tolist() if width else []):
        at, shift = divmod(bit, 64)
        values[..., lane] = words[..., at] >> np.uint64(shift)
        if shift + width > 64:
            values[..., lane] |= words[..., at + 1] << np.uint64(64 - shift)
    return values & np.uint64((1 << width) - 1)


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The blocks of these ids, and where each starts; the last number is where they end."""
    parts = [part for at in range(0, len(ids), AT_ONCE) for part in _packed(ids[at : at + AT_ONCE])]
    return np.cumsum([0, *map(len, parts)], dtype=np.int64), b"".join(parts)


def _packed(ids: np.ndarray) -> list[bytes]:
    fill = ids[len(ids) // BLOCK * BLOCK :].min(initial=2**32 - 1)
    blocks = np.append(ids, np.full(-len(ids) % BLOCK, fill, np.uint32)).astype(np.uint64).reshape(-1, BLOCK)
    base = blocks.min(axis=1, keepdims=True)
    above = blocks - base
    bits = np.frexp(above.astype(np.float64))[1].astype(np.uint8)
    fitting = int(FITTING * BLOCK)
    widths = np.partition(bits, fitting, axis=1)[:, fitting]
    low = above & ((np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1))[:, None]
    bodies: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        packed = pack_bits(low[own].reshape(len(own), -1, 64), width).astype("<u8").reshape(len(own), -1)
        for at, words in zip(own.tolist(), packed):
            bodies[at] = words.tobytes()
    row, position = np.nonzero(bits > widths[:, None])
    high = (above[row, position] >> widths[row].astype(np.uint64)).astype("<u4")
    heads = np.zeros(len(blocks), HEAD)
    heads["base"], heads["width"], heads["exceptions"] = base[:, 0], widths, np.bincount(row, minlength=len(blocks))
    ends = np.cumsum(heads["exceptions"], dtype=np.int64)
    position = position.astype("<u2")
    return [
        b"".join((heads[i].tobytes(), bodies[i], position[start:end].tobytes(), high[start:end].tobytes()))
        for i, (start, end) in enumerate(zip((ends - heads["exceptions"]).tolist(), ends.tolist()))
    ]


def _places(starts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Where ``counts`` values of ``size`` bytes lie that follow each start."""
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(starts, counts)[:, None] + size * within[:, None] + np.arange(size)


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data`` (bytes), BLOCK for each."""
    heads = data[starts[:, None] + np.arange(HEAD.itemsize)].view(HEAD)[:, 0]
    above = np.zeros((len(starts), BLOCK), np.uint64)
    for width in np.unique(heads["width"][heads["width"] > 0]).tolist():
        own = np.flatnonzero(heads["width"] == width)
        size = BLOCK // 8 * width
        packed = data[starts[own, None] + HEAD.itemsize + np.arange(size)].view("<u8").reshape(len(own), -1, width)
        above[own] = unpack_bits(packed, width).reshape(len(own), BLOCK)
    counts = heads["exceptions"].astype(np.int64)
    first = starts + HEAD.itemsize + BLOCK // 8 * heads["width"].astype(np.int64)
    if counts.any():
        position = data[_places(first, counts, 2)].view("<u2")[:, 0]
        high = data[_places(first + 2 * counts, counts, 4)].view("<u4")[:, 0].astype(np.uint64)
        row = np.repeat(np.arange(len(starts)), counts)
        above[row, position] |= high << heads["width"][row].astype(np.uint64)
    return (above + heads["base"][:, None]).astype(np.uint32).ravel()
