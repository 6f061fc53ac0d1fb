"""Group words that differ in one letter, and find the form most writers use.

The vocabulary is kept as two tries, one read forwards and one backwards, whose nodes are
numbered.  A pair of node numbers (prefix, suffix) then stands for a place in a word: with
one letter between the two it is a word with a letter skipped, with none it is the word
itself cut in two.  Words with the same pair around a skipped letter differ in that letter
alone; a word with a letter skipped that equals another word's cut has one letter more.
An equality join on the pairs so finds exactly the neighbours, without comparing strings.
No pair has more words than the alphabet has letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[a-zÀ-ÿ]+"


def word_frequencies(docs: DataFrame, min_letters: int = 5, min_count: int = 3, text: str = "text") -> DataFrame:
    """Words of `min_letters` letters or more found `min_count` times or more: `word` and `n`.

    A word is an unbroken run of Latin letters up to U+00FF; only A-Z are folded to lower
    case.  A null text has no words; repeated rows count as often as they occur.
    """
    words = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    rows = docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_letters)
    return rows.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _numbered(nodes: DataFrame, name: str) -> DataFrame:
    """Number the distinct rows of a trie's node table; stored, so that the numbers stay."""
    return materialize(nodes.distinct().withColumn(f"{name}_node", F.monotonically_increasing_id()), f"{name}-nodes")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words with exactly one letter inserted, deleted or replaced.

    `words` has distinct, non-null `word` and its count `n`.  Returns `word`, `n`, `near`
    and `near_n`.
    """
    cuts = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("at")).selectExpr(
        "word", "n", "at", "left(word, at) as prefix", "substr(word, at + 1) as suffix"
    )
    prefixes, suffixes = _numbered(cuts.select("prefix"), "prefix"), _numbered(cuts.select("suffix"), "suffix")
    # Where the next letter repeats the one before, skipping it gives the same string again.
    skips = cuts.where("at < length(word)").selectExpr(
        "word", "n", "prefix", "substr(suffix, 2) as suffix", "true as skipped", "at = 0 or right(prefix, 1) != left(suffix, 1) as first"
    )
    whole = cuts.selectExpr("word", "n", "prefix", "suffix", "false as skipped", "true as first")
    places = materialize(
        whole.unionByName(skips).join(prefixes, "prefix").join(suffixes, "suffix").select("prefix_node", "suffix_node", "skipped", "first", "word", "n"),
        "trie-node-pairs",
    )
    a, b = places.where("skipped").alias("a"), places.alias("b")
    pair = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("prefix_node", "suffix_node")]
    found = a.join(b, pair).where("a.word != b.word and (b.skipped or a.first)")
    both = F.array(F.struct("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")), F.struct("b.word", "b.n", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    # Replacements are found from either side, a missing letter from the longer word only.
    return found.select(F.inline(F.when(F.col("b.skipped"), F.slice(both, 1, 1)).otherwise(both)))


def spelling_variants(words: DataFrame, dominance: float = 2) -> DataFrame:
    """Trace every word to the form it is probably a misspelling of.

    `words` has `word` and its count `n`, one row per word; null words are left out.
    Returns per word: `word`, `form` (its most frequent near word, the first in code-point
    order among equals, if it is at least `dominance` times as frequent, else null), `root`
    (the last form when forms are followed from word to word, the word itself without one),
    `n`, `n_near` (its near words) and `form_n`.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead round in a circle")
    words = materialize(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    judged = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    common = F.col("form_n") >= dominance * F.col("n")
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    judged = materialize(judged, "word-forms")

    # Counts at least double on the way, so a path is short; each round doubles its reach.
    paths = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = paths.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        paths = materialize(paths.join(on, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word-roots")
        if paths.where("moved").isEmpty():
            break
    return judged.join(paths.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
