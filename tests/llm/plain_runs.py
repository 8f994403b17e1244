"""Brute-force reference for periodic run detection that checks every period at every word."""

import hashlib

import numpy as np


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def reference_runs(words: list[str], min_words: int = 12) -> tuple[list[tuple], str]:
    """Return each run's (start, length, period) and the text with runs collapsed to one period."""
    vocab: dict[str, int] = {}
    ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    runs = []
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate([[False], ids[:-period] == ids[period:], [False]])
        starts, stops = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        is_long = stops - starts + period >= max(min_words, 2 * period)
        for start, end in zip(
            starts[is_long].tolist(), (stops[is_long] + period).tolist()
        ):
            segment = words[start:end]
            if not any(
                segment[:-shift] == segment[shift:] for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    dropped = {
        pos
        for start, size, period in runs
        for pos in range(start + period, start + size)
    }
    collapsed = " ".join(word for pos, word in enumerate(words) if pos not in dropped)
    return sorted(runs, key=lambda run: (run[0], run[2])), collapsed


def reference_report(words: list[str]) -> tuple:
    runs, collapsed = reference_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs),
        *stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in (runs_csv, collapsed)),
    )
