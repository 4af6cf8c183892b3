"""Set-similarity join: pairs of entities whose member sets overlap, by Jaccard similarity.

A naive join pairs every two entities that share a member, which for a heavy
member (a reviewer of a third of all businesses) is quadratic in its group.
Prefix filtering avoids that. Members are ordered globally from rarest to
most common; a pair with overlap at least ``o`` must share a member within
the first ``|A| - o + 1`` members of each set, and any qualifying pair needs
``o >= max(min_common, ceil(t * |A|))``. Common members therefore fall out of
the prefixes, and candidate pairs come only from rare shared members.

Most candidates share just that one member, so two upper bounds on the overlap
are checked before any is verified. Small sets carry a signature, one bit per
member's hash, and the bits that two signatures share bound the overlap. For large
sets the members shared within the prefixes, plus those left beyond the prefix that
ends first, bound it. What remains is verified exactly with joins.

Ids are long next to the little that is known of a member, so each edge travels with
its ids only twice: once by member and once by set. From then on numbers stand for them.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.functions.thresholds import ceil_div_col
from cobasket.operators.baskets import BASKET, ITEM
from cobasket.runtime import stage

# A signature has so many words of 64 bits.
WORDS = [f"word_{i}" for i in range(8)]


def _signature(member: str, members: Window) -> dict[str, Column]:
    """The words of a set's signature: one bit set for each member's hash."""
    digest = F.xxhash64(member)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(digest, 8), F.lit(64)).cast("int"))
    word = F.pmod(digest, F.lit(len(WORDS)))
    # Members of one set only can never be shared.
    return {
        name: F.bit_or(F.when((word == i) & (F.col("df") >= 2), bit).otherwise(F.lit(0).cast("long"))).over(members)
        for i, name in enumerate(WORDS)
    }


def _bits(word: Callable[[str], Column]) -> Column:
    """How many bits are set in all words that ``word`` gives."""
    return reduce(Column.__add__, (F.bit_count(word(name)) for name in WORDS))


def _needed(n: Column, num: int, den: int, min_common: int) -> Column:
    """The least overlap of a qualifying pair, as ``num / den`` of ``n`` rounded up."""
    return F.greatest(F.lit(min_common).cast("long"), ceil_div_col(n * num, F.lit(den)))


def _numbered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """The rows gathered by ``key``, with a ``number`` for each of its values.

    ``key`` and ``order`` tell all rows apart, so that a task that runs again gives the same numbers.
    """
    gathered = rows.sortWithinPartitions(key, *order).withColumn("row", F.monotonically_increasing_id())
    return gathered.withColumn("number", F.min("row").over(Window.partitionBy(key))).drop("row")


def _members(edges: DataFrame, min_jaccard: Fraction, min_common: int) -> DataFrame:
    """The members that sets share, one row for each set and member, with what is known of the set.

    ``set`` and ``member`` are numbers; ``n`` is the size of the set, ``in_prefix`` tells whether the member is in
    its prefix, ``max_df`` how common the last member there is, and ``hidden`` how many members the signature lacks.
    """
    by_item = _numbered(edges.select(BASKET, ITEM).repartition(ITEM).distinct(), ITEM, BASKET)
    by_item = by_item.withColumn("df", F.count("*").over(Window.partitionBy(ITEM)))
    by_item = by_item.select(BASKET, F.col("number").alias("member"), "df")
    members = Window.partitionBy(BASKET)
    place = F.row_number().over(members.orderBy("df", "member"))
    need = _needed(F.col("n"), min_jaccard.numerator, min_jaccard.denominator, min_common)
    described = (
        _numbered(by_item.repartition(BASKET), BASKET, "df", "member")
        .withColumnRenamed("number", "set")
        .withColumns({"n": F.count("*").over(members), "total": F.count_if(F.col("df") >= 2).over(members)})
        .withColumns(_signature("member", members))
        .withColumn("in_prefix", place <= F.col("n") - need + 1)
        .withColumn("max_df", F.max(F.when(F.col("in_prefix"), F.col("df"))).over(members))
        .withColumn("hidden", F.col("total") - _bits(F.col))
        .where((F.col("n") >= min_common) & (F.col("df") >= 2))
    )
    return stage(described.drop("df", "total"), "set_members")


def _candidates(members: DataFrame, min_jaccard: Fraction, min_common: int) -> DataFrame:
    """``(a, b, n_a, n_b)``: numbers and sizes of all two sets with enough overlap, and of some others."""
    num, den = min_jaccard.numerator, min_jaccard.denominator
    prefix = members.where("in_prefix").drop(BASKET, "in_prefix")
    a, b = prefix.alias("a"), prefix.alias("b")
    small = F.least(F.col("a.n"), F.col("b.n"))
    large = F.greatest(F.col("a.n"), F.col("b.n"))
    # common / (n_a + n_b - common) >= num / den, solved for common.
    needed = _needed(small + large, num, num + den, min_common)
    # Members whose bit another member of the set has as well are hidden in the signature.
    at_most = _bits(lambda word: F.col(f"a.{word}").bitwiseAND(F.col(f"b.{word}"))) + F.least("a.hidden", "b.hidden")
    # What two sets share outside their prefixes lies beyond the one that ends first.
    beyond_a, beyond_b = (_needed(F.col(f"{side}.n"), num, den, min_common) - 1 for side in "ab")
    beyond = (
        F.when(F.col("a.max_df") < F.col("b.max_df"), beyond_a)
        .when(F.col("a.max_df") > F.col("b.max_df"), beyond_b)
        .otherwise(F.greatest(beyond_a, beyond_b))
    )
    return (
        a.join(
            b,
            (F.col("a.member") == F.col("b.member"))
            & (F.col("a.set") < F.col("b.set"))
            & (small * den >= large * num)
            & (at_most >= needed),
        )
        .groupBy(
            F.col("a.set").alias("a"),
            F.col("b.set").alias("b"),
            F.col("a.n").alias("n_a"),
            F.col("b.n").alias("n_b"),
            (needed - beyond).alias("least_met"),
        )
        .agg(F.count(F.lit(1)).alias("met"))
        .where(F.col("met") >= F.col("least_met"))
        .select("a", "b", "n_a", "n_b")
    )


def _named(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``pairs`` with the ids of the sets ``a < b`` in place of their numbers."""
    names = members.groupBy("set").agg(F.first(BASKET).alias("name"))
    for side in ("a", "b"):
        own = names.select(F.col("set").alias(side), F.col("name").alias(f"name_{side}"))
        pairs = pairs.join(own, side).drop(side)
    ids = [F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b")]
    return pairs.select(*ids, *(c for c in pairs.columns if not c.startswith("name_")))


def candidate_pairs(edges: DataFrame, min_jaccard: float, min_common: int) -> DataFrame:
    """``(a, b)``: all sets ``a < b`` with enough overlap, and some others."""
    t = Fraction(str(min_jaccard))
    members = _members(edges, t, min_common)
    return _named(_candidates(members, t, min_common).select("a", "b"), members)


def jaccard_pairs(edges: DataFrame, min_jaccard: float, min_common: int) -> DataFrame:
    """``(a, b, common, jaccard)`` for sets ``a < b`` with enough overlap.

    ``edges`` holds ``(basket_id, item)`` rows without nulls; each basket is a set
    of items, so repeated rows change nothing. Thresholds are exact: ``common >= min_common`` and
    ``common / |A or B| >= min_jaccard`` compared in integers.
    """
    t = Fraction(str(min_jaccard))
    members = _members(edges, t, min_common)
    # Verify by walking the smaller set of each candidate.
    smaller = F.col("n_a") <= F.col("n_b")
    probe = _candidates(members, t, min_common).select(
        F.when(smaller, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(smaller, F.col("b")).otherwise(F.col("a")).alias("b"),
        (F.col("n_a") + F.col("n_b")).alias("n"),
    )
    common = (
        probe.join(members.select(F.col("set").alias("a"), "member"), "a")
        .join(members.select(F.col("set").alias("b"), "member"), ["b", "member"], "left_semi")
        .groupBy("a", "b", "n")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    union = F.col("n") - F.col("common")
    found = common.where((F.col("common") >= min_common) & (F.col("common") * t.denominator >= union * t.numerator))
    return _named(found.select("a", "b", "common", (F.col("common") / union).alias("jaccard")), members)
