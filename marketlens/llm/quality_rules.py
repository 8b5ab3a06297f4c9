"""Line-first text cleaning and document rejection, in Spark's own expressions.

Each line is judged alone: it must read like prose (closing punctuation, few
symbols), and must not be navigation or boilerplate. Lines that fail are
removed. A document that loses too much of its text that way is rejected, as is
one that is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]"
#: Marks that end sentences, quotes and list introductions, and what may stand behind them.
CLOSING_MARKS = ".!?:;…。！？؟।"
AFTER_CLOSING = " \t\r\f\v\"'”’»)]"
#: Marks that stand between the entries of a menu or a path.
SEPARATORS = r"[|>»›•·→]"
MENU_ENTRIES = ("home", "menu", "next", "previous", "back to top", "skip to content", "skip to main content", "log in", "login", "sign up", "read more", "share this")
#: A line that is one of those entries, whatever blanks and marks stand around its words.
MENU_LINE = r"^[.:>»\s]*(?:" + "|".join(entry.replace(" ", r"[.:>»\s]+") for entry in MENU_ENTRIES) + r")[.:>»\s]*$"
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use cookies", "uses cookies", "accept cookies",
    "accept all cookies", "enable javascript", "subscribe to our newsletter", "click here to", "lorem ipsum", "powered by wordpress",
)
#: A line with this many separators is navigation.
MOST_SEPARATORS = 3
#: A line fails with more symbols than this for each of its characters.
SYMBOLS_PER_CHARACTER = 0.1
#: Smallest share of the text that must be left.
LEAST_LEFT = 0.5
#: Bits that hold a window's place beside its hash.
PLACE_BITS = 15


def split_words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def has_word(line: Column) -> Column:
    """Whether a line holds anything but ASCII white space."""
    return line.rlike(r"[^\x20\x09-\x0D]")


def line_passes(line: Column, lowered: Column, symbols: Column) -> Column:
    """Whether one line stays: closed by punctuation, few symbols, no navigation, no boilerplate."""
    closed = F.substring(F.rtrim(line, F.lit(AFTER_CLOSING)), -1, 1).isin(*CLOSING_MARKS)
    few_symbols = symbols <= SYMBOLS_PER_CHARACTER * F.length(line)
    menu = lowered.rlike(MENU_LINE) | (F.regexp_count(line, F.lit(SEPARATORS)) >= MOST_SEPARATORS)
    boilerplate = reduce(or_, [F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE])
    return closed & few_symbols & ~menu & ~boilerplate


def _twice(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
    """The members of a sorted array that are the same as a neighbour."""
    first = F.filter(F.sequence(F.lit(0), F.size(ordered) - 2), lambda i: same(F.get(ordered, i), F.get(ordered, i + 1)))
    pairs = F.flatten(F.transform(first, lambda i: F.array(F.get(ordered, i), F.get(ordered, i + 1))))
    return F.when(F.size(ordered) > 1, F.array_distinct(pairs)).when(ordered.isNotNull(), F.slice(ordered, 1, 0))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside 3-word windows that the text holds twice or more.

    Windows are sorted by their hash, so that equal ones are neighbours; of their
    places each covers three words less its overlap with the next. Hash and place
    share one number, in long texts a pair.
    """
    count = F.greatest(F.size("words") - 2, F.lit(0))
    docs = docs.withColumn("windows", F.transform(F.slice("words", F.lit(1), count), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    docs = docs.withColumn("windows", F.when(repeats, F.col("windows")).otherwise(F.array().cast("array<bigint>")))
    short = F.size("windows") < 1 << PLACE_BITS
    docs = docs.withColumn("packed", F.when(short, F.sort_array(F.transform("windows", lambda h, i: F.shiftleft(h, PLACE_BITS).bitwiseOR(i.cast("long"))))))
    docs = docs.withColumn("paired", F.when(~short, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))))).drop("windows")
    from_packed = F.transform(_twice(F.col("packed"), lambda x, y: F.shiftright(x.bitwiseXOR(y), PLACE_BITS) == 0), lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1))
    from_paired = F.transform(_twice(F.col("paired"), lambda x, y: x["h"] == y["h"]), lambda x: x["i"])
    docs = docs.withColumn("places", F.sort_array(F.coalesce(from_packed, from_paired))).drop("packed", "paired")
    covered = F.transform("places", lambda p, i: F.coalesce(F.least(F.get("places", i + 1) - p, F.lit(3)), F.lit(3)).cast("long"))
    return docs.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop("places")


def clean_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: counts, the text without its failing lines, and the verdict.

    Returns ``id``, the columns named in ``keep``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50
    words, or over half of the words in repeated windows), ``kept``, ``left`` (the
    share of the characters in lines that pass) and ``clean_text``. A document is
    kept when ``base_failed`` is false and at least ``LEAST_LEFT`` of it is left.

    Words are separated by ASCII white space. Blank lines are neither judged nor
    removed. A null or empty text has no words and fails. Repeated rows and ids are
    judged one by one; columns not named in ``keep`` are dropped, so their names
    cannot clash.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = docs.select(F.struct(id, *keep).alias("row"), body.alias("body"))
    docs = docs.withColumn("words", split_words(F.col("body"))).withColumn("lines", F.split("body", "\n"))
    docs = docs.withColumn("lowered", F.split(F.lower("body"), "\n")).withColumn("symbols", F.transform("lines", lambda x: F.regexp_count(x, F.lit(SYMBOLS))))
    filled = F.filter("lines", has_word)
    # Zipped, so that no step inside the loop over lines refers to a whole array, which Spark might compute for every line.
    judged = F.filter(F.arrays_zip("lines", "lowered", "symbols"), lambda x: ~has_word(x["lines"]) | line_passes(x["lines"], x["lowered"], x["symbols"]))
    passing = F.transform(judged, lambda x: x["lines"])
    docs = docs.select(
        "row",
        "words",
        F.length("body").alias("length"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.aggregate("symbols", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_symbols"),
        filled.alias("filled"),
        F.array_join(passing, "\n").alias("clean_text"),
    )
    docs = docs.withColumn("n_dup_lines", (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long")).drop("filled")
    docs = _repeated_words(docs).drop("words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    docs = docs.withColumn("base_failed", failed).withColumn("left", F.length("clean_text") / F.greatest("length", F.lit(1)))
    # The row number, never negative, keeps filters on the verdict above this step; below it they would compute every count again.
    kept = F.when(F.monotonically_increasing_id() >= 0, ~F.col("base_failed") & (F.col("left") >= LEAST_LEFT)).otherwise(False)
    return docs.select("row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "left", "clean_text")
