"""Finding and aligning word passages: n-gram hits, full and banded local alignment."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

_WORD = re.compile(r"[^\W_]+")
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5


def plain_words(text: str | None) -> list[str]:
    """Letters and digits in runs, in small letters: what survives new punctuation or capitals."""
    return _WORD.findall((text or "").lower())


def grams(found: list[str], n: int) -> zip:
    return zip(*(found[i:] for i in range(n)))


def regions(places: list[tuple[int, int]], length: int) -> list[tuple[int, int, list[int]]]:
    """Joins hits of one reference of ``length`` words into the regions its copies may cover.

    ``places`` are (position in the text, position in the reference) in text order. Returns
    start, end and the hit positions in the reference of each region.
    """
    out: list[tuple[int, int, list[int]]] = []
    for at, ref in places:
        # Room for as many inserted words again as the reference has on either side of the hit.
        start, end = max(0, at - 2 * ref - 4), at + 2 * (length - ref) + 4
        if out and start <= out[-1][1] and end - out[-1][0] <= 8 * length + 64:
            out[-1] = (out[-1][0], max(end, out[-1][1]), [*out[-1][2], ref])
        else:
            out.append((start, end, [ref]))
    return out


def _codes(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    code: dict[str, int] = defaultdict(lambda: len(code))
    return np.array([code[w] for w in a], np.int64), np.array([code[w] for w in b], np.int64)


def _best_end(a: np.ndarray, b: np.ndarray, strict: float) -> tuple[float, int, int]:
    """Smith-Waterman score and where the best alignment ends in ``a`` and ``b`` (exclusive)."""
    gap, mismatch = strict * GAP, strict * MISMATCH
    slope = gap * np.arange(len(b) + 1)
    row, best = np.zeros(len(b) + 1), (0.0, 0, 0)
    for i, word in enumerate(a, 1):
        new = np.maximum(row - gap, 0)
        np.maximum(new[1:], row[:-1] + np.where(b == word, MATCH, -mismatch), out=new[1:])
        row = np.maximum.accumulate(new + slope) - slope  # gaps along the row
        j = int(row.argmax())
        if row[j] > best[0]:
            best = (float(row[j]), i, j)
    return best


def local_alignment(a: list[str], b: list[str], strict: float = 1) -> tuple[float, int, int]:
    """Smith-Waterman of ``a`` against ``b``: score, and the span of the best match in ``b``.

    Edits cost ``strict`` times as much as usual.
    """
    x, y = _codes(a, b)
    score, i, j = _best_end(x, y, strict)
    if not score:
        return 0.0, 0, 0
    _, _, back = _best_end(x[:i][::-1], y[:j][::-1], strict)
    return score, j - back, j


def banded_matches(a: list[str], b: list[str], shift: int, band: int) -> np.ndarray:
    """Aligns ``a`` to ``b`` within ``band`` words of the diagonal ``shift``.

    Returns the matched positions as rows (index in ``a``, index in ``b``): the most that
    keep their order in both, found by dynamic programming over the band only.
    """
    x, y = _codes(a, b)
    width = 2 * band + 1
    score = np.zeros((len(x) + 1, width + 1), np.int32)  # column k: index i + shift + k - band in b; last: outside
    hit = np.zeros((len(x) + 1, width), bool)
    for i, word in enumerate(x, 1):
        at = np.arange(i - 1 + shift - band, i + shift + band)
        inside = (at >= 0) & (at < len(y))
        hit[i] = inside & (y[np.clip(at, 0, max(0, len(y) - 1))] == word) if len(y) else False
        # One word on in a alone moves a column right in the row above; one on in both stays.
        new = np.maximum(score[i - 1, 1:], score[i - 1, :-1] + hit[i])
        score[i, :-1] = np.maximum.accumulate(new)
    found, i, k = [], len(x), int(score[len(x), :-1].argmax())
    while i > 0 and k >= 0:
        if k and score[i, k] == score[i, k - 1]:
            k -= 1
        elif k + 1 < width and score[i, k] == score[i - 1, k + 1]:
            i, k = i - 1, k + 1
        else:
            if hit[i, k]:
                found.append((i - 1, i - 1 + shift + k - band))
            i -= 1
    return np.array(found[::-1], np.int64).reshape(-1, 2)
