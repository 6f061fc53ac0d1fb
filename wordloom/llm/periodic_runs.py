"""Find stretches of text that repeat themselves with a fixed period, and keep one period of each.

A word of such a run occurs at least once in every period.  Words that occur more rarely
in a segment therefore cannot lie in a run, and split it; in the smaller segments other
words become rare, so splitting goes on until every segment is stable.  Ordinary prose
falls apart at once, and only what survives is scanned for lags: where a window of words
next occurs again after q words, and q is no more than the window's length, q is the
smallest period there, and a run lasts as long as this lag stays the same.  Windows double
in length from scan to scan, so a text of n words takes about n log n steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import add_columns
from wordloom.llm.words import Words, joined, mixed, split_words

MIN_WORDS, MIN_PERIODS = 24, 3
RUNS = "runs array<struct<start:long,length:long,period:long>>, collapsed_text string"


def _spread(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions begin, begin + 1, ... of all segments in a row, and the segment of each."""
    segment = np.repeat(np.arange(len(begin)), count)
    return np.arange(len(segment)) + (begin - np.cumsum(count) + count)[segment], segment


def _within(hashes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return mixed(hashes + segment.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _stretches(inside: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each unbroken stretch of `inside` within one group."""
    joint = inside[1:] & inside[:-1] & (group[1:] == group[:-1])
    return np.flatnonzero(inside & ~np.append(False, joint)), np.flatnonzero(inside & ~np.append(joint, False))


def recurring_segments(words: Words, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the segments in which every word occurs `min_periods` times or more."""
    begin, end = words.first[:-1], words.first[1:]
    stable = []
    while True:
        long = end - begin >= min_words
        begin, end = begin[long], end[long]
        if not len(begin):
            break
        at, segment = _spread(begin, end - begin)
        _, word, count = np.unique(_within(words.hashes[at], segment), return_inverse=True, return_counts=True)
        rare = count[word] < min_periods
        split = np.bincount(segment[rare], minlength=len(begin)) > 0
        stable.append((begin[~split], end[~split]))
        first, last = _stretches(~rare & split[segment], segment)
        begin, end = at[first], at[last] + 1
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*stable)) if stable else (begin, end)


def periodic_runs(words: Words, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every run, by first word, then period.

    A run has at least `min_words` words and `min_periods` periods, and no word next to it
    would continue the period.
    """
    begin, end = recurring_segments(words, min_words, min_periods)
    prefix, found = words.prefix(), []
    window = 1 << max(min_words // 2, 1).bit_length() - 1  # the longest that recurs in the shortest run
    shortest = 1
    while True:
        enough = end - begin >= max(min_words, min_periods * shortest)
        begin, end = begin[enough], end[enough]
        if not len(begin):
            break
        at, segment = _spread(begin, end - begin - window + 1)
        hashes = _within(words.runs(prefix, at, at + window), segment)
        order = np.argsort(hashes, kind="stable")
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[:-1]] = np.where(hashes[order[1:]] == hashes[order[:-1]], np.diff(at[order]), 0)
        # Lags that count are at most a window long, so one number holds lag and segment.
        first, last = _stretches((lag >= shortest) & (lag <= window), lag + segment * (window + 1))
        period, length = lag[first], last - first + lag[first] + window
        runs = length >= np.maximum(min_words, min_periods * period)
        found.append((at[first][runs], length[runs], period[runs]))
        shortest, window = window + 1, 2 * window
    start, length, period = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, text: str = "text") -> DataFrame:
    """Add the periodic runs of each text, and the text with one period left of each.

    New columns: `runs` (start, length and period in words, by start, then period),
    `strongest` (the run with the most periods, the first of equals; null without a run)
    and `collapsed_text`, the remaining words joined by single spaces.  A word goes if any
    run holds it after that run's first period.  A null text has no words.  Input columns
    with these names are replaced; all others pass unchanged, and so do repeated rows.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        words = split_words(column)
        start, length, period = periodic_runs(words, min_words, min_periods)
        steps = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(steps, start + period, 1)
        np.add.at(steps, start + length, -1)
        row = np.searchsorted(words.first, start, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - words.first[row]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
        offsets = np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)
        return {"runs": pa.ListArray.from_arrays(pa.array(offsets), runs), "collapsed_text": joined(words, np.cumsum(steps[:-1]) == 0)}

    # Lengths and periods are compared crosswise, which is exact.
    strongest = F.expr("""reduce(runs, cast(null as struct<start:long,length:long,period:long>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    return add_columns(docs.drop("strongest"), compute, RUNS, text).withColumn("strongest", strongest)
