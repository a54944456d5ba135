"""Anchors of long repeats, from a recompression of word sequences."""

from __future__ import annotations

import numpy as np

from tallyframe.llm.text_arrays import mix

_LAST = np.uint64(2**64 - 1)


def recompress(words: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Name runs, then pairs of neighbours, then pairs of those: symbol names and where each starts.

    A round splits all symbols into left and right ones by their names and joins every left
    one with a right one that follows.  Names come from the content alone, so they agree
    between all texts and tasks, and what happens to a symbol depends on its neighbours
    only: inside equal word sequences, all symbols are equal but for those within
    ``2**rounds`` words of an end.
    """
    names, starts = words.copy(), np.arange(len(words))
    if len(words) > 2:
        inner = 1 + np.flatnonzero((words[1:-1] == words[:-2]) & (words[1:-1] == words[2:]))
        names[inner] = mix(words[inner] + np.uint64(1))
    for level in range(rounds):
        side = mix(names + np.uint64(level + 2)) & np.uint64(1)
        left = np.flatnonzero((side[:-1] == 0) & (side[1:] == 1))
        names[left] = mix(names[left] * np.uint64(0x9E3779B97F4A7C15) + names[left + 1])
        kept = np.ones(len(names), bool)
        kept[left + 1] = False
        names, starts = names[kept], starts[kept]
    return names, starts


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` over every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:len(values) - (size - width)], values[size - width:])


def anchors(words: np.ndarray, window: int, rounds: int, firsts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``window`` words its anchor, then the anchors at their different places, and these places.

    The anchor is one of the symbols that the window shares with every equal one: the one of
    most words, and among these the one of least name.  It depends on the window's words alone,
    so many texts can lie in ``words`` one after another: ``firsts`` then holds where each begins,
    and at last the number of words.  Windows that reach into a next text have the anchor 0.
    """
    edge = 2**rounds
    choices = window - 3 * edge + 1
    if choices < 1:
        raise ValueError(f"{rounds} rounds need windows of at least {3 * edge} words")
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    names, starts = recompress(words, rounds)
    spans = np.diff(starts, append=len(words))
    keys = np.full(len(words), _LAST)
    keys[starts] = (edge - spans).astype(np.uint64) << np.uint64(60) | names >> np.uint64(4)
    chosen = _sliding(keys[edge:len(words) - window + edge + choices], choices, np.minimum)
    if firsts is not None:
        ends = np.repeat(firsts[1:], np.diff(firsts))[:len(chosen)]
        chosen[ends - np.arange(len(chosen)) < window] = 0
    around = np.concatenate([np.zeros(choices - 1, np.uint64), chosen, np.zeros(choices - 1, np.uint64)])
    places = keys[edge:edge + len(chosen) + choices - 1]
    at = np.flatnonzero(_sliding(around, choices, np.maximum) == places)
    return chosen, places[at], at + edge
