"""Learned decision lists for document quality.

Sequential covering learns, from labelled documents, an ordered list of readable rules: a
rule is a conjunction of thresholds on text statistics that rejects what it covers.  Each
rule is grown condition by condition on one part of the labelled rows, pruned on the
other, and accepted only if it is precise enough there; what it covers is set aside
before the next.  The list becomes one ordered Spark conditional expression.

One statistic is learned as well: how many words of a text begin with a stem that, among
the labelled documents, occurs in toxic ones almost alone.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.batches import add_columns
from wordloom.llm.words import mixed, split_words
from wordloom.session import materialize

REPEAT_WORDS = 5
COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_digits long, n_bare_words long"
)
# Shares that the rules set thresholds on, as SQL over the counts; null where there is nothing to share.
MEASURES = {
    "words": "n_words",
    "chars_per_word": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "bare_words": "try_divide(n_bare_words, n_words)",
    "marked_words": "n_marked_words",
}
STEM_LETTERS = range(4, 9)


def _flags(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(chars.encode())] = 1
    return table


_SYMBOLS = _flags("#*$%&|<>")
_CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _flags("0123456789")
_CODE_POINTS = np.array([(b & 0xC0) != 0x80 for b in range(256)], dtype=np.int64)
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], dtype=np.int64)


def _sums(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(table[data])])


def _repeated_words(words) -> np.ndarray:
    """Per text, the words inside windows of five words that occur twice or more in it."""
    starts, text = words.window_starts(REPEAT_WORDS)
    windows = words.runs(words.prefix(), starts, starts + REPEAT_WORDS) ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0 if len(order) else np.zeros(0, dtype=bool)
    twice = np.zeros(len(order), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    steps = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    steps[starts[twice]] += 1
    np.add.at(steps, starts[twice] + REPEAT_WORDS, -1)
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])[words.first])


def text_counts(column: pa.Array) -> dict[str, pa.Array]:
    """The counts named in `COUNTS` for every text."""
    words = split_words(column)
    data, offsets = words.data, words.offsets
    per_text = lambda table: np.diff(_sums(table, data)[offsets])
    chars, letters = _sums(_CODE_POINTS, data), _sums(_LETTERS, data)
    in_words = np.concatenate([[0], np.cumsum(chars[words.ends] - chars[words.starts])])
    bare = np.concatenate([[0], np.cumsum(letters[words.ends] == letters[words.starts])])
    # Lines end at a line feed or with their text; only those with a word count.
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    row = np.searchsorted(offsets[1:], begin, side="right")
    begin, row = begin[row < len(offsets) - 1], row[row < len(offsets) - 1]
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, begin)]
    end = np.minimum(next_break, offsets[1:][row])
    worded = np.searchsorted(words.starts, end) > np.searchsorted(words.starts, begin)
    begin, end, row = begin[worded], end[worded], row[worded]
    line = words.bytes_hash(begin, end)
    order = np.lexsort((line, row))
    again = (np.diff(line[order]) == 0) & (np.diff(row[order]) == 0)
    n = len(offsets) - 1
    made = {
        "n_words": words.counts(),
        "word_chars": np.diff(in_words[words.first]),
        "n_symbols": per_text(_SYMBOLS),
        "n_dup_lines": np.bincount(row[order[1:]][again], minlength=n),
        "n_repeat_words": _repeated_words(words),
        "n_lines": np.bincount(row, minlength=n),
        "n_capitals": per_text(_CAPITALS),
        "n_digits": per_text(_DIGITS),
        "n_bare_words": np.diff(bare[words.first]),
    }
    return {name: pa.array(values.astype(np.int64)) for name, values in made.items()}


@dataclass(frozen=True)
class Condition:
    """`measure` is at least, or at most, `bound`."""

    measure: str
    at_least: bool
    bound: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.measure] >= self.bound if self.at_least else table[self.measure] <= self.bound

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.at_least else '<='} {self.bound!r}D"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), rows)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: Rule = ()
    while len(rule) < most and (rows & ~bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, gain = None, 1e-9
        for measure, values in table.items():
            bounds = np.unique(np.quantile(values[rows & bad], np.linspace(0, 1, 33)))
            for condition in (Condition(measure, side, float(b)) for side in (True, False) for b in bounds):
                inside = rows & condition.holds(table)
                p1, n1 = (inside & bad).sum(), (inside & ~bad).sum()
                if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                    best, gain = condition, g
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(table)
    return rule


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most_rules: int = 16, most_conditions: int = 4
) -> list[Rule]:
    """Learn an ordered list of rejecting rules from measures and labels of the same rows."""
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    grow = np.arange(len(bad)) % 3 != 0
    while len(rules) < most_rules and (left & grow & bad).sum() >= 5:
        rule = _grow(table, bad, left & grow, most_conditions)
        worth = lambda r: ((c := _covered(r, table, left & ~grow)) & bad).sum() * 2 - c.sum()
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        covered = _covered(rule, table, left) if rule else left & False
        if not covered.any() or min(bad[covered & part].mean() if (covered & part).any() else 0 for part in (grow, ~grow)) < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def as_expression(rules: list[Rule]) -> Column:
    """The decision list as a Spark condition: false where a rule rejects, else true."""
    if not rules:
        return F.lit(True)
    tests = [F.coalesce(F.expr(" and ".join(c.sql() for c in rule)), F.lit(False)) for rule in rules]
    return reduce(lambda list_, test: list_.when(test, False), tests[1:], F.when(tests[0], False)).otherwise(True)


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """The texts of about `sample` labelled documents at most, chosen by a hash of their id.

    `labels` has `quality`, 0 for documents to reject, and may have `toxic`, 1 for
    documents to reject.  Rows without a quality label or without a document are ignored.
    """
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    judged = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("poor"), toxic.alias("toxic"))
    share = min(1.0, sample / max(judged.count(), 1))
    judged = judged.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return materialize(docs.select("doc_id", "text").join(judged, "doc_id"), "labelled-texts")


def toxic_stems(labelled: DataFrame, precision: float = 0.95, least: int = 5, least_share: float = 0.01) -> list[str]:
    """Word beginnings that mark toxic texts, the most frequent first.

    A stem needs `least` toxic texts and `least_share` of all of them, and at most
    `1 - precision` of the texts it occurs in may be harmless.  Of stems that begin with
    one another the most frequent is taken, and of equally frequent ones the longest.
    """
    found = [F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<!\p{{L}})\p{{L}}{{{n}}}"), F.lit(0)) for n in STEM_LETTERS]
    needed = max(least, least_share * labelled.where("toxic").count())
    counts = (
        labelled.select("toxic", F.explode(F.array_distinct(F.concat(*found))).alias("stem"))
        .groupBy("stem")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
        .where((F.col("toxic") >= needed) & (F.col("toxic") >= precision * F.col("texts")))
        .orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem")
    )
    stems: list[str] = []
    for row in counts.select("stem").collect():
        if not any(row.stem.startswith(s) or s.startswith(row.stem) for s in stems):
            stems.append(row.stem)
    return stems


def count_texts(docs: DataFrame, stems: list[str] = (), text: str = "text") -> DataFrame:
    """Add the text counts to every row, `n_marked_words` being words that begin with a stem.

    A null text has no words.  Input columns named like the counts are replaced; all
    others pass unchanged.
    """
    marked = F.regexp_count(F.lower(text), F.lit(rf"(?<!\p{{L}})(?:{'|'.join(stems)})")) if stems else F.lit(0)
    return add_columns(docs.withColumn("n_marked_words", F.coalesce(marked, F.lit(0))), text_counts, COUNTS, text)


def learned_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> tuple[list[str], list[Rule]]:
    """Learn toxic stems and rejecting rules from a bounded sample of the labelled documents.

    Rules against toxic texts look at marked words alone, as the other statistics tell
    nothing about them but their language.  Their thresholds come from a third of the
    sample that had no part in choosing the stems.  Rules against poor texts follow in the
    list.  Without documents labelled toxic or poor the list is empty.
    """
    labelled = labelled_texts(docs, labels, sample).withColumn("unseen", F.pmod(F.xxhash64("doc_id", F.lit("stems")), F.lit(3)) == 0)
    stems = toxic_stems(labelled.where("not unseen"))
    rows = (
        count_texts(labelled, stems)
        .where("n_words > 0")
        .orderBy(F.xxhash64("doc_id"), "n_words", "word_chars", "poor", "toxic")
        .select("poor", "toxic", "unseen", *[F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()])
        .toPandas()
    )
    poor, toxic, unseen = (rows[flag].to_numpy(dtype=bool) for flag in ("poor", "toxic", "unseen"))
    table = {name: rows[name].to_numpy() for name in MEASURES}
    marked = {"marked_words": table.pop("marked_words")[unseen]}
    return stems, learn_rules(marked, toxic[unseen]) + learn_rules(table, poor)


def judge_quality(counted: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `base_failed` and `kept` to rows with text counts.

    `base_failed` marks texts with fewer than 10 words or with more than a fifth of their
    words in repeated windows; they are not kept.  The rules decide about the others.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & as_expression(rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = read("documents").select("doc_id", "text")
    stems, rules = learned_rules(docs, read("labels"))
    return judge_quality(count_texts(docs, stems), rules).select("doc_id", *counts, "base_failed", "kept")
