"""Words of many texts as NumPy arrays of positions and 64-bit names.

A word is a maximal run of bytes outside ``SPACES``.  Hashing works on slices of the
byte buffer, so memory follows the number of words and not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
#: Ends a text; what looks back two bytes sees no other text.
GAP = b"\n\n"
#: Bytes hashed at once.
SLICE = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
#: Two families of byte codes, for names that must not collide together.
_CODES = np.random.default_rng(20240229).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        for name, factor in (("up", _STEP), ("down", _BACK)):
            table = np.full(SLICE + 1, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (in place)."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values ^= values >> np.uint64(33)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(33)
    return values


def joined(texts: Sequence[str | None], most_bytes: int = 1 << 22) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, text_starts)`` for runs of texts of about ``most_bytes`` together.

    ``data`` holds texts ``first..last-1`` as UTF-8, each followed by two newlines; a null
    text is empty.  A text longer than ``most_bytes`` comes alone.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if parts and size + len(raw) > most_bytes:
            yield first, i, *_laid_out(parts)
            first, parts, size = i, [], 0
        parts.append(raw)
        size += len(raw) + len(GAP)
    if parts:
        yield first, first + len(parts), *_laid_out(parts)


def _laid_out(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + len(GAP) for p in parts], out=starts[1:])
    return np.frombuffer(GAP.join(parts) + GAP, np.uint8), starts


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space))
    return edges[0::2], edges[1::2]


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """A 64-bit name for each word; equal words have equal names in every task."""
    up, down = _power_tables()
    names, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + SLICE, "right"))
        if j <= i:  # one word longer than a slice
            total = 0
            for at in range(base, int(ends[i]), SLICE):
                piece = _CODES[family][data[at:min(at + SLICE, int(ends[i]))]]
                total += int((piece * up[:len(piece)]).sum(dtype=np.uint64)) * pow(_STEP, at - base, 1 << 64)
            names[i] = total % (1 << 64)
            i += 1
            continue
        piece = _CODES[family][data[base:int(ends[j - 1])]]
        piece *= up[:len(piece)]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=sums[1:])
        at = starts[i:j] - base
        names[i:j] = (sums[ends[i:j] - base] - sums[at]) * down[at]
        i = j
    return mix(names)


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """A name for each run of ``size`` consecutive entries, by doubling shorter runs."""
    if len(names) < size:
        return np.empty(0, np.uint64)
    total, covered, run, width = None, 0, names, 1
    while True:
        if size & width:
            part = run[covered:]
            if total is None:
                total = part.copy()
            else:
                n = min(len(total), len(part))
                total = total[:n] + part[:n] * np.uint64(pow(_STEP, covered, 1 << 64))
            covered += width
        if covered == size:
            return mix(total[:len(names) - size + 1].copy())
        run = run[:-width] + run[width:] * np.uint64(pow(_STEP, width, 1 << 64))
        width *= 2
