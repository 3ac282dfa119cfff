"""Find stretches of words that repeat with a fixed period, and leave one period of each.

A run is a stretch of words with smallest period q in which words q apart are
equal, at least three periods and 24 words long, that cannot be extended. Each of
its words occurs three times or more in it. So words that are rarer than that
in a segment split the segment, again and again, until all words left could be in
a run; ordinary text is gone by then. What is left is compared with itself at
the lags where a block of words returns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixellog.llm.shingles import mix
from pixellog.session import ship_package

LEAST_WORDS, LEAST_PERIODS = 24, 3
# A segment is split further while that takes away one word in so many. It need not end: the comparison is exact.
WORTHWHILE = 200
# Lags below this are all compared; longer ones only where a block returns.
SHORT_LAG = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the segments of ``words`` (numbers from 0) that may hold runs."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST_WORDS:
            continue
        segment = words[start:end]
        if segment.max() > 4 * len(segment):
            segment = np.unique(segment, return_inverse=True)[1]
        rare = np.flatnonzero(np.bincount(segment)[segment] < LEAST_PERIODS)
        borders = np.concatenate(([-1], rare, [len(segment)]))
        long = np.flatnonzero(np.diff(borders) > LEAST_WORDS)
        parts = [(start + int(borders[i]) + 1, start + int(borders[i + 1])) for i in long]
        if len(rare) * WORTHWHILE > len(segment):
            waiting += parts
        else:
            yield from parts


def stretches(words: np.ndarray, lag: int) -> list[Run]:
    """Stretches long enough for a run in which words ``lag`` apart are equal."""
    differ = np.flatnonzero(words[lag:] != words[:-lag])
    borders = np.concatenate(([-1], differ, [len(words) - lag]))
    equal = np.diff(borders) - 1
    long = np.flatnonzero(equal + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag))
    return [Run(int(borders[i]) + 1, int(equal[i]) + lag, lag) for i in long]


def unexplained(lags: np.ndarray, begins: np.ndarray, size: int, runs: Iterable[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Leave out blocks that return only because they lie in one of ``runs``, whole periods apart."""
    for run in runs:
        if run.length >= 2 * size and len(lags):
            inside = (begins >= run.start) & (begins + lags + size <= run.start + run.length)
            keep = ~(inside & (lags % run.period == 0))
            lags, begins = lags[keep], begins[keep]
    return lags, begins


def runs_in_segment(words: np.ndarray) -> list[Run]:
    """All runs among ``words``, by comparing them with themselves at every lag that may have one.

    Let B be the power of two from q / 2 to q. A run of period q holds a whole
    block of B words that begins at a multiple of B, and the block returns q
    words later. So for each B, a block is looked for only from B to 2 B words on.
    Names stand for the blocks: a block is named by the names of its halves.
    """
    # A stretch at several periods of a run is that run again. Lags rise, so the smallest period is known first.
    known: dict[tuple[int, int], Run] = {}

    def compare(lag: int) -> list[Run]:
        new = [run for run in stretches(words, lag) if (run.start, run.length) not in known]
        known.update({(run.start, run.length): run for run in new})
        return new

    for lag in range(1, min(SHORT_LAG, len(words) // LEAST_PERIODS + 1)):
        compare(lag)
    names, size = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while size * LEAST_PERIODS <= len(words):
        if size >= SHORT_LAG:
            places = np.arange(size, len(names))
            begins = (places // size - 1) * size
            same = names[places] == names[begins]
            lags, begins = unexplained((places - begins)[same], begins[same], size, known.values())
            while len(lags):
                lag = int(lags.min())
                later = lags > lag
                lags, begins = unexplained(lags[later], begins[later], size, compare(lag))
        names = mix(names[: len(names) - size] * _FACTOR + names[size:])
        size *= 2
    return list(known.values())


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text, by start and then by period."""
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    found = [
        Run(start + run.start, run.length, run.period)
        for start, end in segments(numbered)
        for run in runs_in_segment(numbered[start:end])
    ]
    return sorted(found, key=lambda run: (run.start, run.period))


def collapse(text: str) -> tuple[list[Run], str]:
    """The runs of ``text``, and its words without those that only repeat a run's first period."""
    # Bytes are split at white space within ASCII only.
    words = text.encode("utf-8", "surrogatepass").split()
    runs = find_runs(words) if len(words) >= LEAST_WORDS else []
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run.start + run.period : run.start + run.length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


REPETITION_TYPE = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def repetition(text: Column) -> Column:
    """``runs`` and the ``collapsed`` text of each whole text; null counts as empty."""

    @F.pandas_udf(REPETITION_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [collapse(text) for text in batch]
            runs = pd.Series([[run._asdict() for run in runs] for runs, _ in found], dtype=object)
            yield pd.DataFrame({"runs": runs, "collapsed": pd.Series([text for _, text in found], dtype=object)})

    return find(F.coalesce(text, F.lit("")))


def with_repetition(documents: DataFrame, name: str = "repetition") -> DataFrame:
    """Add ``name``, a struct of ``runs`` (``start, length, period``) and the ``collapsed`` text.

    Words are parted by ASCII white space and numbered from 0. ``collapsed`` joins
    with single spaces the words that no run repeats from its first period.
    Every row is kept; other columns pass unchanged, and one called ``name`` is
    replaced. Null and empty texts have no runs and an empty collapsed text.
    """
    ship_package(documents.sparkSession)
    return documents.withColumn(name, repetition(F.col("text")))
