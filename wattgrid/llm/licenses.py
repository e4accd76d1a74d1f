"""License notices in texts: winnowed fingerprints pick candidates, banded alignment measures them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wattgrid.llm.passages import banded_matches, grams, plain_words

GRAM, WINNOW = 3, 2

#: Words that tell related licenses apart, as do numbers. They must agree however much else does.
RELATIVES = {"lesser", "affero", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives"}


def license_texts() -> dict[str, list[str]]:
    """Full texts of short licenses and the standard notices of long ones, by SPDX identifier."""
    files = resources.files("wattgrid.llm").joinpath("license_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8").split("\n----\n") for f in files}


def agrees(template: list[str], words: list[str], pairs: np.ndarray) -> bool:
    """Whether an alignment leaves out no word that decides between relatives, on either side."""
    ours, theirs = set(pairs[:, 0].tolist()), set(pairs[:, 1].tolist())
    if any((w in RELATIVES or w[-1].isdigit()) and i not in ours for i, w in enumerate(template)):
        return False
    inside = range(int(pairs[0, 1]), int(pairs[-1, 1]) + 1)
    return not any(words[i] in RELATIVES and i not in theirs for i in inside)


def winnow(words: list[str], gram: int = GRAM, window: int = WINNOW) -> dict[tuple[str, ...], int]:
    """The word n-gram with the least hash in each run of ``window`` n-grams, and its position."""
    every = [(xxhash.xxh64_intdigest(" ".join(g)), at, g) for at, g in enumerate(grams(words, gram))]
    runs = range(max(1, len(every) - window + 1)) if every else []
    return {g: at for _, at, g in (min(every[i : i + window]) for i in runs)}


def band_of(template: list[str]) -> int:
    """How many words a copy of the template may have gained or lost on the way."""
    return 2 + len(template) // 8


def find_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    min_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License notices in every document: ``id``, ``license``, ``coverage``, ``start_word``, ``end_word``, ``notice``.

    ``coverage`` is the share of the template's words that the passage has in the same order.
    Numbers and words such as Lesser, Affero, ND and SA must agree. Words are compared without punctuation and capitals, and positions count such words. Where
    templates overlap, the one that matches most words is reported. A template needs at least
    three words. NULL and empty texts have no notices; repeated rows are reported each.
    """
    known = [
        (name, words)
        for name, texts in (license_texts() if templates is None else templates).items()
        for words in map(plain_words, texts)
        if len(words) >= GRAM
    ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sizes = defaultdict(list), []
        for k, (_, words) in enumerate(known):
            marks = winnow(words)
            sizes.append(len(marks))
            for gram, at in marks.items():
                index[gram].append((k, at))
        index.default_factory = None
        for batch in batches:
            rows = []
            for n, text in enumerate(batch.column(1)):
                words = plain_words(text.as_py())
                hits = sorted((k, at - ref) for at, g in enumerate(grams(words, GRAM)) if g in index for k, ref in index[g])
                rows += [(n, *notice) for notice in notices(words, candidates(hits, sizes))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                    *(pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds, 1)),
                ],
                names=["id", "license", "coverage", "start_word", "end_word", "notice"],
            )

    def candidates(hits: list[tuple[int, int]], sizes: list[int]) -> Iterator[tuple[int, int]]:
        """Where templates may begin: places with a fifth of a template's fingerprints close by."""
        at = 0
        while at < len(hits):
            k, first = hits[at]
            end = at
            while end < len(hits) and hits[end][0] == k and hits[end][1] <= first + band_of(known[k][1]):
                end += 1
            if 5 * (end - at) >= sizes[k]:
                yield k, hits[(at + end) // 2][1]
            at = end

    def notices(words: list[str], places: Iterator[tuple[int, int]]) -> list[tuple]:
        found = []
        for k, shift in places:
            name, template = known[k]
            band = band_of(template)
            low = max(0, shift - band)
            part = words[low : shift + len(template) + band]
            pairs = banded_matches(template, part, shift - low, band)
            if len(pairs) >= min_coverage * len(template) and agrees(template, part, pairs):
                start, end = low + int(pairs[0, 1]), low + int(pairs[-1, 1]) + 1
                found.append((len(pairs), len(pairs) / len(template), -start, end, name))
        kept: list[tuple] = []
        for _, coverage, start, end, name in sorted(found, reverse=True):
            if all(end <= k[2] or -start >= k[3] for k in kept):
                kept.append((name, coverage, -start, end, " ".join(words[-start:end])))
        return sorted(kept, key=lambda k: k[2])

    kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, license string, coverage double, start_word long, end_word long, notice string")
