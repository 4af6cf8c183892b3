"""Quality rules as a cascade that asks the most telling rule per second first.

All rules are column expressions. A document is rejected by the first rule it breaks, and the later
ones are not needed to reject it, so their order decides the cost but never the result. Cost and
rejections of each rule are measured on a sample. Which rule a rejected document is said to break goes
by the fixed order of ``rules``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.common import WORD
from cobasket.runtime import stage

WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 1000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice.

    Sorting the windows' hashes brings equal ones together. Their places, sorted again, give
    the words covered: five for a window, less what the next one covers too.
    """

    def covered(places: Column) -> Column:
        reach = F.transform(
            places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
        )
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda s: F.filter(
            s, lambda w, k: (F.get(s, k - 1)["h"].eqNullSafe(w["h"])) | (F.get(s, k + 1)["h"].eqNullSafe(w["h"]))
        )
        return _let(F.sort_array(F.transform(_let(pairs, twins), lambda w: w["i"])), covered)

    def windows(own: Column) -> Column:
        last = F.size(own) - WINDOW_WORDS
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(WINDOW_WORDS)))
        )

    some = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
        repeated(found)
    )
    return _let(words, lambda own: F.when(F.size(own) <= WINDOW_WORDS, F.lit(0).cast("long")).otherwise(_let(windows(own), some)))


def measures(text: str = "text") -> dict[str, Column]:
    """What the rules look at, for whole texts; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(f"({WORD})"))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    return {
        "n_words": F.regexp_count(whole, F.lit(WORD)).cast("long"),
        "word_chars": (F.length(whole) - F.regexp_count(whole, F.lit(r"[\x20\x09-\x0D]"))).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": _repeat_words(words),
    }


def base_failed() -> Column:
    """Too short, or too much of it repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules(text: str = "text") -> dict[str, Column]:
    """Further rules: true for a document that breaks one. They use the columns of ``measures``."""
    whole, words = F.coalesce(F.col(text), F.lit("")), F.col("n_words")
    return {
        "symbols": F.col("n_symbols") > 0.2 * words,
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 25 * words),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.size(F.split(whole, "\n", -1)),
        "shouting": F.regexp_count(whole, F.lit(r"\p{Lu}")) * 2 > F.col("word_chars"),
        "exclamations": F.regexp_count(whole, F.lit("!")) > 0.5 * words,
        "no_letters": F.regexp_count(whole, F.lit(r"\p{L}")) * 2 < F.col("word_chars"),
    }


def cascade_order(measured: DataFrame, checks: dict[str, Column], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``checks`` by rejections per second on up to ``rows`` rows, the highest first."""
    sample = stage(measured.limit(rows), "rules")

    def timed(broken: Column) -> tuple[int, float]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(broken)).first()[0]
        return rejected, time.perf_counter() - start

    # What any job takes isn't a rule's cost.
    timed(F.lit(False))
    least = timed(F.length("text") < 0)[1]
    gain = {}
    for name, broken in checks.items():
        rejected, seconds = timed(broken)
        gain[name] = rejected / max(seconds - least, 1e-3)
    return sorted(gain, key=gain.get, reverse=True)


def apply_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``measures``, base_failed, kept and broken_rule.

    A document's verdict ends at the first rule it breaks, in the order of ``cascade_order``. Where it is asked for,
    broken_rule names the first of ``rules`` that the document breaks, ``base`` for the base
    rules, and is null for kept documents. Null and empty texts fail for want of words. Columns
    of these names are replaced; repeated rows are judged each.
    """
    found = measures()
    plain = {n: c for n, c in found.items() if n != "n_repeat_words"}
    order = cascade_order(docs.select("text").limit(SAMPLE_ROWS).withColumns(plain), rules())
    judged = docs.withColumns(found).withColumn("base_failed", base_failed())
    checks, rejected = rules(), F.when(F.col("base_failed"), F.lit(True))
    for name in order:
        rejected = rejected.when(checks[name], F.lit(True))
    broken = F.when(rejected.isNull(), F.lit(None)).when(F.col("base_failed"), F.lit("base"))
    for name, check in checks.items():
        broken = broken.when(check, F.lit(name))
    return judged.withColumn("kept", rejected.isNull()).withColumn("broken_rule", broken)
