"""Word arrays against Python's own splitting."""

import numpy as np

from tallyframe.llm import text_arrays as ta


def test_words_and_names_follow_the_text(monkeypatch):
    monkeypatch.setattr(ta, "SLICE", 64)
    monkeypatch.setattr(ta, "_powers", {})
    texts = ["a b  a", None, "", "x" * 300 + " a " + "x" * 300, "é b a\x0bb " * 40]
    names = {}
    for first, last, data, starts in ta.joined(texts, 100):
        begin, end = ta.word_bounds(data)
        words = [data[s:e].tobytes() for s, e in zip(begin, end)]
        assert words == b" ".join((t or "").encode() for t in texts[first:last]).split()
        for word, name in zip(words, ta.word_names(data, begin, end)):
            assert names.setdefault(word, name) == name
    assert len(set(names.values())) == len(names)


def test_window_names_tell_windows_apart():
    rng = np.random.default_rng(3)
    names = ta.mix(rng.integers(1, 4, 500).astype(np.uint64))
    for size in (1, 2, 3, 7, 8, 35):
        got = ta.window_names(names, size)
        windows = [tuple(names[i:i + size]) for i in range(len(names) - size + 1)]
        assert len(got) == len(windows)
        assert len(set(zip(windows, got.tolist()))) == len(set(windows)) == len(set(got.tolist()))
    assert len(ta.window_names(names[:5], 6)) == 0
