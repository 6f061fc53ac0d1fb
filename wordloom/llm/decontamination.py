"""Find benchmark questions in documents, also when their numbers and names were changed.

Texts are brought to a template: numbers, units after them and capitalised words inside a
sentence become typed placeholders, case and punctuation go.  The capitalised word that
opens a sentence may be a name or not, so windows with one are hashed in both readings.
Windows of template words are joined with those of the benchmark.  Windows on one diagonal of a document
and an item form a passage; its slots are then compared: a passage counts only if, all
through it or in a stretch that is long enough by itself, every value of the item always
became the same value in the document.  Items too short for a window, or so full of numbers
that their template says little, are sought by their exact words instead.  Everything is
expressed in DataFrame functions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import materialize

WINDOW = 8  # words; a power of two, see _window_hashes
LEAST_WORDS = 4  # shorter items cannot be told from ordinary language
BROADCAST_WINDOWS = 500_000  # about 16 MB
UNITS = "kg|mg|g|km|cm|mm|m|miles|mile|feet|foot|inches|inch|litres|liters|ml|l|hours|hour|minutes|minute|seconds|days|years|dollars|euros|pounds|percent"
NUMBER, NAME, UNIT = "0", "1", "2"
OPENER = "3="  # stands before a word that may be a name
_MIDDLE_NAME = r"\p{Lu}(?<=[\p{L}\p{N},;]\s\p{Lu})\p{L}*"
_OPENER = r"(\p{Lu}(?<![\p{L}\p{N}=]\p{Lu})\p{L}*)"


def template_words(text: Column, values: bool = False) -> Column:
    """The template of a text as an array of words.

    A capitalised word that opens a sentence follows the mark `OPENER`.  With `values`, it
    is a name, and each placeholder is followed by = and what it stands for; both forms have
    the same number of words in the same places.
    """
    keep = (lambda mark, group: f"{mark}=${group}") if values else (lambda mark, _: mark)
    text = F.translate(text, "=", "")
    text = F.regexp_replace(text, r"(\p{Nd}[\p{Nd}.,]*)", keep(NUMBER, 1))
    number = f"{NUMBER}=[\\p{{Nd}}.,]*" if values else NUMBER
    text = F.regexp_replace(text, rf"({number}) ?({UNITS})\b", f"$1 {keep(UNIT, 2)}")
    text = F.regexp_replace(text, f"({_MIDDLE_NAME})", keep(NAME, 1))
    text = F.regexp_replace(text, _OPENER, f"{NAME}=$1" if values else f"{OPENER}$1")
    text = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\s=]+", ""))
    return F.filter(F.split(text, r"\s+"), lambda word: word != "")


def _windows(texts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per window of `WINDOW` words: `columns`, `at` (its first word) and `window` (its hash).

    A window with sentence openers has a second row, `named`, in which they are names.
    Hashes of neighbouring runs are joined pairwise, so each pass doubles their length.
    """
    marked = F.array_join("words", " ")
    forms = {"plain": F.replace(marked, F.lit(OPENER), F.lit("")), "named": F.regexp_replace(marked, f"{OPENER}\\S+", NAME)}
    hashed = texts.select(*columns, *(F.transform(F.split(text, " "), lambda word: F.xxhash64(word)).alias(form) for form, text in forms.items()))
    length = 1
    while length < WINDOW:
        joined = {}
        for form in forms:
            left = F.expr(f"slice({form}, 1, greatest(size({form}) - {length}, 0))")
            right = F.expr(f"slice({form}, {length + 1}, greatest(size({form}) - {length}, 0))")
            joined[form] = F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))
        hashed = hashed.withColumns(joined)
        length *= 2
    both = F.arrays_zip("plain", "named")
    # The outer form, since Spark would filter on the array's size and compute it all twice.
    rows = "inline(array(named_struct('window', both.plain, 'named', false), named_struct('window', nullif(both.named, both.plain), 'named', true)))"
    return hashed.select(*columns, F.posexplode_outer(both).alias("at", "both")).select(*columns, "at", F.expr(rows)).where("window is not null")


# For each slot, where a stretch that holds it can begin: after the last slot before it in
# which the same value of the item became another one.
STARTS = """
    transform(slots, slot -> named_struct('at', slot.at, 'start', coalesce(1 + array_max(transform(
        filter(slots, other -> other.at < slot.at and other.item = slot.item and other.doc != slot.doc), other -> other.at)), 0)))"""
# Words in the longest stretch without such a contradiction.
CONSISTENT_WORDS = """
    aggregate(starts, named_struct('start', 0, 'longest', 0),
        (found, slot) -> named_struct('start', greatest(found.start, slot.start), 'longest', greatest(found.longest, slot.at - found.start)),
        found -> greatest(found.longest, size(alike) - found.start))"""


def exact_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation other than that inside numbers."""
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s.,]+|(?<!\p{Nd})[.,]|[.,](?!\p{Nd})", "")
    return F.filter(F.split(text, r"\s+"), lambda word: word != "")


def _exact_passages(docs: DataFrame, items: DataFrame, min_words: int, min_share: float, text: str) -> DataFrame | None:
    """Passages with the exact words of `items`, or None if there are no items to seek."""
    words = items.select("item_id", exact_words(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS)
    words = words.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    # Windows have from LEAST_WORDS to WINDOW words, so this is a handful of numbers.
    lengths = [row.length for row in words.select("length").distinct().collect()]
    if not lengths:
        return None
    windows = "transform(sequence(0, size(words) - length), at -> named_struct('at', at, 'window', xxhash64(length, slice(words, at + 1, length))))"
    sought = words.select("item_id", F.size("words").alias("item_words"), F.inline(F.expr(windows)).alias("item_at", "window"))
    sought = materialize(sought, "exact-windows")
    side = F.broadcast(sought) if sought.count() <= BROADCAST_WINDOWS else sought
    texts = docs.where("doc_id is not null").select("doc_id", exact_words(F.col(text)).alias("words"))
    found = texts.withColumn("length", F.explode(F.array(*map(F.lit, sorted(lengths))))).where("size(words) >= length")
    passages = (
        found.select("doc_id", "length", F.inline(F.expr(windows)))
        .join(side, "window")
        .groupBy("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.min("at").alias("first_word"), (F.max("at") - F.min("at") + F.first("length")).alias("n_words"))
    )
    enough = F.col("n_words") >= F.least(F.lit(min_words), min_share * F.col("item_words"))
    return passages.where(enough).select("doc_id", "item_id", "first_word", "n_words", F.lit(0).alias("changed_slots"))


def contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.5, text: str = "text"
) -> DataFrame:
    """Passages of `docs` (by `doc_id`) that match a benchmark item (`item_id`, `text`).

    A passage counts if it covers `min_words` words or the share `min_share` of an item;
    if its values contradict each other, a stretch of it without contradiction must do so.
    Returns `doc_id`, `item_id`, `first_word` and `n_words` in template words, and
    `changed_slots`.  An item without a window that has enough plain words is found by its
    exact words, values included; one of fewer than `LEAST_WORDS` words matches nothing, as
    do null texts and rows without an id.  Repeated rows give their passages once.
    """
    items = benchmark.select("item_id", template_words(F.col("text")).alias("words"))
    literal = f"""size(filter(slice(words, at + 1, {WINDOW}),
        word -> word not in ('{NUMBER}', '{NAME}', '{UNIT}') and not (named and startswith(word, '{OPENER}')))) >= {WINDOW // 2}"""
    sought = materialize(
        _windows(items, ["item_id", "words"]).where(literal).select("item_id", F.col("at").alias("item_at"), "window").distinct(), "benchmark-windows"
    )
    # A benchmark is small next to a corpus; one that is not goes through a shuffle.
    side = F.broadcast(sought) if sought.count() <= BROADCAST_WINDOWS else sought
    texts = docs.where("doc_id is not null").select("doc_id", template_words(F.col(text)).alias("words"))
    passages = (
        _windows(texts, ["doc_id"])
        .join(side, "window")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.min("at").alias("first_word"), (F.max("at") - F.min("at") + WINDOW).alias("n_words"))
    )
    sizes = items.select("item_id", F.size("words").alias("item_words"))
    long_enough = (F.col("n_words") >= min_words) | (F.col("n_words") >= min_share * F.col("item_words"))
    passages = materialize(passages.join(sizes, "item_id").where(long_enough), "benchmark-passages")

    valued = lambda rows, id_, name: rows.select(id_, template_words(F.col("text"), values=True).alias(name))
    alike = F.expr(
        """filter(
            zip_with(
                slice(item_words_valued, first_word - shift + 1, n_words),
                slice(doc_words_valued, first_word + 1, n_words),
                (a, b) -> named_struct('item', a, 'doc', if(substring_index(a, '=', -1) = substring_index(b, '=', -1), a, b))),
            pair -> substring_index(pair.item, '=', 1) = substring_index(pair.doc, '=', 1))"""
    )
    slots = F.expr("filter(transform(alike, (pair, at) -> named_struct('at', at, 'item', pair.item, 'doc', pair.doc)), slot -> contains(slot.item, '='))")
    enough = F.expr(CONSISTENT_WORDS) >= F.least(F.lit(min_words), min_share * F.col("item_words"))
    templated = (
        docs.select("doc_id", F.col(text).alias("text"))
        .join(passages, "doc_id")
        .withColumn("doc_words_valued", template_words(F.col("text"), values=True))
        .drop("text")
        .join(valued(benchmark, "item_id", "item_words_valued"), "item_id")
        .withColumn("alike", alike)
        .withColumn("slots", slots)
        .withColumn("starts", F.expr(STARTS))
        .where(~F.exists("starts", lambda slot: slot["start"] > 0) | enough)
        .select("doc_id", "item_id", "first_word", "n_words", F.size(F.filter("slots", lambda pair: pair["item"] != pair["doc"])).alias("changed_slots"))
        .distinct()
    )
    exact = _exact_passages(docs, benchmark.join(sought, "item_id", "left_anti"), min_words, min_share, text)
    return templated if exact is None else templated.unionByName(exact)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the passages."""
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return contaminated_passages(read("documents"), read("benchmark"))
