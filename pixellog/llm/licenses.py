"""Find license texts and notices in documents.

Templates are cut into runs of three words; winnowing keeps the smallest hash
of every three neighbouring runs, so any five words that a document shares with
a template leave a common fingerprint. An inverted index of the templates'
fingerprints names the candidates, and a banded alignment of words then tells
which part of the template is there and where. Words that tell a license from
its relatives, such as its name and version, must be there exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixellog.llm.license_texts import NOTICES
from pixellog.llm.shingles import WordHasher, chunks, mix
from pixellog.session import ship_package

RUN_WORDS = 3
WINDOW = 3
# The same words as in WordHasher: letters, digits, underscores, all beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z_\x80-\U0010ffff]+")
MATCHES = "array<struct<license: string, coverage: double, start: int, end: int>>"


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of word runs, and the place of each run's first word."""
    count = len(words) - RUN_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(count, np.uint64)
    for step in range(RUN_WORDS):
        runs = mix(runs + words[step : step + count])
    kept = np.zeros(count, bool)
    windows = np.lib.stride_tricks.sliding_window_view(runs, min(WINDOW, count))
    kept[np.arange(len(windows)) + windows.argmin(axis=1)] = True
    return runs[kept], np.flatnonzero(kept)


def align(template: np.ndarray, words: np.ndarray, first: int, band: int) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``words``, near the diagonal at ``first``.

    Returns the number of equal words and the places of the first and the last.
    """
    width = 2 * band + 1
    # For each offset in the band: equal words so far, first place, last place.
    best = [(0, 0, 0)] * (width + 1)
    for at, word in enumerate(template):
        row: list[tuple[int, int, int]] = []
        for offset in range(width):
            place = first + at + offset - band
            options = [best[offset + 1] if offset + 1 < width else (0, 0, 0), row[-1] if row else (0, 0, 0), best[offset]]
            if 0 <= place < len(words) and words[place] == word:
                found, start, _ = best[offset]
                options.append((found + 1, start if found else place, place))
            row.append(max(options, key=lambda option: (option[0], option[1], -option[2])))
        best = [*row, (0, 0, 0)]
    found, start, end = max(best, key=lambda option: (option[0], option[1], -option[2]))
    return found, start, end


def holds(words: np.ndarray, phrases: list[bytes]) -> bool:
    """Whether each phrase, given as the bytes of its word hashes, is in ``words``."""
    text = words.tobytes()
    return all(phrase in text for phrase in phrases)


class LicenseIndex:
    """Inverted index from fingerprints to the places of templates that hold them."""

    def __init__(self, notices: dict[str, list[str]]):
        self.hasher = WordHasher()
        self.templates = [(name, self.words(text)) for name, texts in notices.items() for text in texts]
        self.phrases = [
            [self.words(phrase).tobytes() for phrase in re.findall(r"\{(.*?)\}", text)]
            for texts in notices.values()
            for text in texts
        ]
        self.places = defaultdict(list)
        for number, (_, words) in enumerate(self.templates):
            for run, place in zip(*fingerprints(words)):
                self.places[int(run)].append((number, int(place)))
        self.runs = np.array(sorted(self.places), np.uint64)

    def words(self, text: str) -> np.ndarray:
        return self.hasher.words([text.lower().encode()])[0]

    def matches(self, text: str, words: np.ndarray, runs: np.ndarray, places: np.ndarray, coverage: float) -> list[tuple]:
        """Non-overlapping matches in one text: license, coverage, start and end character."""
        starts = defaultdict(set)
        for run, place in zip(runs, places):
            for number, at in self.places[int(run)]:
                starts[number].add(int(place) - at)
        found = []
        for number, diagonals in starts.items():
            name, template = self.templates[number]
            band, last = 3 + len(template) // 20, None
            for diagonal in sorted(diagonals):
                if last is not None and diagonal - last <= band:
                    continue
                last = diagonal
                # A look at the phrases first saves most alignments with related licenses.
                if not holds(words[max(0, diagonal - band) : max(0, diagonal + len(template) + 2 * band)], self.phrases[number]):
                    continue
                equal, start, end = align(template, words, diagonal, band)
                if equal >= coverage * len(template) and holds(words[start : end + 1], self.phrases[number]):
                    found.append((-equal / len(template), -equal, start, end, name))
        kept: list[tuple] = []
        for match in sorted(found):
            if all(match[3] < other[2] or match[2] > other[3] for other in kept):
                kept.append(match)
        if not kept:
            return []
        spans = [word.span() for word in WORD.finditer(text)]
        return [(name, -share, spans[start][0], spans[end][1]) for share, _, start, end, name in sorted(kept, key=lambda m: m[2])]


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, start, end``: one row for each license text found.

    ``coverage`` is the share of the template's words that the document has in
    order, among them all that ``notices`` has in braces; ``start`` and ``end`` are character positions in the text. Where
    templates overlap, the best covered one is kept. Null and empty texts have
    no matches; rows that repeat an id report each on their own.
    """
    ship_package(documents.sparkSession)

    @F.pandas_udf(MATCHES)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = LicenseIndex(notices)
        for batch in batches:
            texts = batch.tolist()
            out: list[list[dict]] = [[] for _ in texts]
            for start, chunk in chunks(texts):
                words, owner = index.hasher.words(chunk)
                runs, places = fingerprints(words)
                known = np.isin(runs, index.runs)
                runs, places = runs[known], places[known]
                for text in np.unique(owner[places]):
                    first, stop = np.searchsorted(owner, [text, text + 1])
                    own = owner[places] == text
                    rows = index.matches(texts[start + text], words[first:stop], runs[own], places[own] - first, coverage)
                    out[start + text] = [dict(zip(("license", "coverage", "start", "end"), row)) for row in rows]
            yield pd.Series(out)

    found = documents.select("doc_id", F.explode(scan(F.coalesce("text", F.lit("")))).alias("match"))
    return found.select("doc_id", "match.*")
