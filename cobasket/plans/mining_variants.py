"""Variants of business-set mining over reviews: levels, chunks, groups, sweeps and summaries.

Unless a job says otherwise, baskets are the distinct non-null business ids
of each non-null user and the threshold is ``max(10, ceil(N / 100))``.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.text import category_tokens
from cobasket.functions.thresholds import support_threshold, support_threshold_col
from cobasket.functions.time import utc_year
from cobasket.operators.baskets import BASKET, ITEM, basket_edges, count_baskets, keep_large_baskets, user_edges
from cobasket.operators.candidates import extend_candidates
from cobasket.operators.mining import frequent_itemsets, mine_levels
from cobasket.operators.profiling import category_counts, category_ranking, place_counts, place_ranking, top_k
from cobasket.operators.son import candidate_itemsets, first_char_chunk, hashed_chunk, local_frequent_itemsets, son, with_chunks
from cobasket.operators.son import chunk_thresholds as thresholds_of_chunks
from cobasket.operators.summaries import association_rules as rules_of, closed_itemsets, maximal_itemsets
from cobasket.plans.common import output_folder, save_table
from cobasket.plans.extraction import STATE, extract_pairs
from cobasket.plans.pair_file_jobs import write_mining_report
from cobasket.runtime import cut_lineage
from cobasket.sources import tables

N_CHUNKS = 4


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(user_edges(tables.reviews(spark, folder, ["user_id", "business_id"])))


def apriori_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per itemset size: candidates allowed by the subset rule and how many are frequent.

    One row per level up to and including the first level with no frequent
    itemset. Level 1 counts all items, level 2 all pairs of frequent items,
    and level k >= 3 the joins of frequent (k-1)-sets whose subsets are all
    frequent.
    """
    edges = _edges(spark, folder)
    s = support_threshold(count_baskets(edges))
    rows: list[tuple[int, int, int]] = []
    n_items = edges.select(ITEM).distinct().count()
    last = None
    for level in mine_levels(edges, s):
        n_frequent = level.frequent.count()
        if level.size == 1:
            n_candidates = n_items
        elif level.size == 2:
            n_candidates = rows[-1][2] * (rows[-1][2] - 1) // 2
        else:
            n_candidates = extend_candidates(_itemsets(last)).count()
        rows.append((level.size, n_candidates, n_frequent))
        last = level
    if last is None:
        rows.append((1, n_items, 0))
    else:
        size = last.size + 1
        if size == 2:
            n_candidates = rows[-1][2] * (rows[-1][2] - 1) // 2
        else:
            n_candidates = extend_candidates(_itemsets(last)).count()
        rows.append((size, n_candidates, 0))
    return spark.createDataFrame(rows, "size int, n_candidates bigint, n_frequent bigint")


def _itemsets(level) -> DataFrame:
    return level.frequent.select(F.concat("prefix", F.array("last")).alias("itemset"))


def _chunked(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    edges = _edges(spark, folder)
    s = support_threshold(count_baskets(edges))
    return with_chunks(edges, first_char_chunk(N_CHUNKS)), s


def chunk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Each chunk's basket count and its share of the threshold, chunk = first character mod 4."""
    chunked, s = _chunked(spark, folder)
    return thresholds_of_chunks(chunked, s)


def chunk_local_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The first pass of two-pass mining: each chunk's frequent sets at its own threshold."""
    chunked, s = _chunked(spark, folder)
    return local_frequent_itemsets(chunked, s)


def son_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The candidates of two-pass mining: itemsets frequent in at least one chunk."""
    chunked, s = _chunked(spark, folder)
    return candidate_itemsets(local_frequent_itemsets(chunked, s))


def son_business_sets(
    spark: SparkSession, folder: str, n_chunks: int = N_CHUNKS, out_dir: str | None = None
) -> DataFrame:
    """Frequent business sets in two passes over ``n_chunks`` chunks of user baskets, with a text report.

    The report lists the candidates of all chunks and the sets that hold over all baskets.
    """
    edges = _edges(spark, folder)
    s = support_threshold(count_baskets(edges))
    candidates, frequent = son(edges, s, hashed_chunk(n_chunks))
    frequent = cut_lineage(frequent)
    write_mining_report(candidates, frequent, output_folder(spark, "son_business_sets", out_dir) + "/report")
    return frequent.select("itemset", F.col("size").cast("int").alias("size"), F.col("support").cast("long").alias("support"))


def report_itemsets_fpgrowth_agreement(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per itemset size, how many frequent business sets FP-growth and the level-wise miner find, and on how many they differ.

    The sets on which they differ are written with both supports.
    """
    edges = _edges(spark, folder)
    s = support_threshold(count_baskets(edges))
    mined = [
        frequent_itemsets(edges, s, method=method).select("itemset", F.col("support").alias(method))
        for method in ("fpgrowth", "levelwise")
    ]
    both = cut_lineage(mined[0].join(mined[1], "itemset", "full"))
    differ = ~F.col("fpgrowth").eqNullSafe(F.col("levelwise"))
    save_table(both.where(differ), output_folder(spark, "fpgrowth_agreement", out_dir) + "/differing")
    return both.groupBy(F.size("itemset").alias("size")).agg(
        F.count("fpgrowth").alias("n_fpgrowth"), F.count("levelwise").alias("n_levelwise"), F.count_if(differ).alias("n_differing")
    )


def frequent_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Business pairs co-reviewed by at least ``max(3, ceil(N / 1000))`` users."""
    edges = _edges(spark, folder)
    s = support_threshold(count_baskets(edges), 1000, 3)
    pairs = frequent_itemsets(edges, s, max_size=2).where(F.col("size") == 2)
    return pairs.select(
        F.col("itemset")[0].alias("business_a"), F.col("itemset")[1].alias("business_b"), "support"
    )


def _grouped_mining(edges: DataFrame, group: str) -> DataFrame:
    edges = cut_lineage(edges)
    thresholds = edges.groupBy(group).agg(
        support_threshold_col(F.count_distinct(BASKET)).alias("min_support")
    )
    return frequent_itemsets(edges, thresholds, [group])


def mine_sets_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent business sets of each state, each with its own threshold."""
    r = tables.reviews(spark, folder, ["user_id", "business_id"])
    b = tables.businesses(spark, folder, ["business_id", "state"]).where(F.col("state").isNotNull())
    edges = basket_edges(r.join(b, "business_id"), "user_id", "business_id", ["state"])
    return _grouped_mining(edges, "state")


def frequent_sets_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent business sets of each (state, city) place as stored, each with its own threshold."""
    r = tables.reviews(spark, folder, ["user_id", "business_id"])
    b = tables.businesses(spark, folder, ["business_id", "state", "city"]).where(F.col("state").isNotNull())
    # Joins drop null keys, and a null city is a place of its own; so each place gets a text that is never null.
    b = b.withColumn("place", F.to_json(F.struct("state", "city")))
    mined = _grouped_mining(basket_edges(r.join(b, "business_id"), "user_id", "business_id", ["place"]), "place")
    place = F.from_json("place", "state string, city string")
    return mined.select(place["state"].alias("state"), place["city"].alias("city"), "itemset", "size", "support")


def mine_sets_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent business sets of each calendar year of review, each with its own threshold."""
    r = tables.reviews(spark, folder, ["user_id", "business_id", "review_date"])
    r = r.withColumn("year", utc_year(r, "review_date").cast("int")).where(F.col("year").isNotNull())
    return _grouped_mining(basket_edges(r, "user_id", "business_id", ["year"]), "year")


def support_threshold_sweep(spark: SparkSession, folder: str, divisors: tuple[int, ...] = (25, 50, 100, 200)) -> DataFrame:
    """Frequent-set counts per size at several thresholds, from a single mining run.

    Mining once at the lowest threshold finds every set of the higher ones,
    which are then counted by filtering.
    """
    edges = _edges(spark, folder)
    n = count_baskets(edges)
    thresholds = {d: support_threshold(n, d) for d in divisors}
    mined = cut_lineage(frequent_itemsets(edges, min(thresholds.values())))
    parts = [
        mined.where(F.col("support") >= s)
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("n_itemsets"))
        .select(F.lit(d).cast("int").alias("divisor"), F.lit(s).cast("long").alias("support_threshold"), "size", "n_itemsets")
        for d, s in thresholds.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def _mined_business_sets(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    edges = _edges(spark, folder)
    n = count_baskets(edges)
    return cut_lineage(frequent_itemsets(edges, support_threshold(n))), n


def maximal_frequent_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent business sets that no larger frequent set contains."""
    return maximal_itemsets(_mined_business_sets(spark, folder)[0])


def closed_frequent_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent business sets with no superset of equal support."""
    return closed_itemsets(_mined_business_sets(spark, folder)[0])


def association_rules(spark: SparkSession, folder: str, min_confidence: float = 0.5) -> DataFrame:
    """Rules 'users who reviewed X also reviewed Y' with confidence and lift."""
    mined, n = _mined_business_sets(spark, folder)
    return rules_of(mined, n, min_confidence)


def mine_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent combinations of categories listed together by businesses."""
    b = tables.businesses(spark, folder, ["business_id", "categories"])
    tokens = b.select("business_id", F.explode(category_tokens(F.col("categories"))).alias("category"))
    edges = cut_lineage(basket_edges(tokens.where(F.col("category") != ""), "business_id", "category"))
    return frequent_itemsets(edges, support_threshold(count_baskets(edges)))


@dataclass
class StateRun:
    """An end-to-end run over one state: where its files are and its results."""

    pairs_path: str
    itemsets: DataFrame
    top_categories: DataFrame
    top_places: DataFrame


def _state_edges(spark: SparkSession, folder: str, state: str, base: str) -> DataFrame:
    extraction = extract_pairs(tables.reviews(spark, folder), tables.businesses(spark, folder), state, base + "/pairs")
    return cut_lineage(user_edges(extraction.pairs))


def mine_state_active_user_sets(
    spark: SparkSession, folder: str, state: str = STATE, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """The real-data run: extract one state's pairs, keep active users, mine, write the report."""
    base = output_folder(spark, "state_active_sets", out_dir)
    edges = cut_lineage(keep_large_baskets(_state_edges(spark, folder, state, base), k))
    s = support_threshold(count_baskets(edges))
    itemsets = save_table(frequent_itemsets(edges, s), base + "/itemsets")
    write_mining_report(itemsets, itemsets, base + "/report")
    return itemsets


def profile_mined_state(spark: SparkSession, folder: str, state: str = STATE, k: int = 10, out_dir: str | None = None) -> StateRun:
    """Extract a state's pairs, mine them, and rank the categories and places of the frequent businesses.

    The frequent businesses are those in any frequent itemset, which are
    exactly the frequent single items; each counts once.
    """
    base = output_folder(spark, "state_profile", out_dir)
    edges = _state_edges(spark, folder, state, base)
    s = support_threshold(count_baskets(edges))
    itemsets = save_table(frequent_itemsets(edges, s), base + "/itemsets")
    found = itemsets.where(F.col("size") == 1).select(F.col("itemset")[0].alias("business_id"))
    businesses = tables.businesses(spark, folder, ["business_id", "state", "city", "categories"]).join(
        found, "business_id", "left_semi"
    )
    cats = top_k(category_counts(businesses), category_ranking(), k).select("rank", "category", "n")
    places = top_k(place_counts(businesses), place_ranking(), k).select("rank", "state", "city", "n")
    cats = save_table(cats, base + "/top_categories")
    places = save_table(places, base + "/top_places")
    return StateRun(base + "/pairs", itemsets, cats, places)


def profile_mined_state_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten categories of the frequent businesses of one state's review pairs."""
    return profile_mined_state(spark, folder).top_categories


def profile_mined_state_places(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten places of the frequent businesses of one state's review pairs."""
    return profile_mined_state(spark, folder).top_places



# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

_EDGES_SQL = """
SELECT DISTINCT user_id AS basket_id, business_id AS item FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""

# Frequent itemsets mined separately per group g, each group with its own
# threshold s from the relation given as thresholds(g, s).
GROUPED_SETS_SQL_TEMPLATE = """
WITH RECURSIVE edges AS ({edges}),
t AS ({thresholds}),
grown(g, basket_id, itemset, last_item, support) AS (
  SELECT e.g, e.basket_id, [e.item], e.item, count(*) OVER (PARTITION BY e.g, e.item)
  FROM edges e JOIN t ON t.g = e.g
  QUALIFY count(*) OVER (PARTITION BY e.g, e.item) >= t.s
  UNION ALL
  SELECT gr.g, gr.basket_id, list_append(gr.itemset, e.item), e.item,
         count(*) OVER (PARTITION BY gr.g, gr.itemset, e.item)
  FROM grown gr
  JOIN edges e ON e.g = gr.g AND e.basket_id = gr.basket_id AND e.item > gr.last_item
  JOIN t ON t.g = gr.g
  QUALIFY count(*) OVER (PARTITION BY gr.g, gr.itemset, e.item) >= t.s
)
SELECT DISTINCT g AS {group}, itemset, len(itemset)::INT AS size, support::BIGINT AS support FROM grown"""

_PER_GROUP_THRESHOLD_SQL = """
SELECT g, greatest(10, (count(DISTINCT basket_id) + 99) // 100) AS s FROM edges GROUP BY g"""

_CHUNKED_EDGES_SQL = f"SELECT (ascii(basket_id) % 4)::INT AS g, basket_id, item FROM ({_EDGES_SQL})"

CHUNK_THRESHOLDS_SQL = f"""
WITH e AS ({_CHUNKED_EDGES_SQL}),
tot AS (SELECT count(DISTINCT basket_id) AS n, greatest(10, (count(DISTINCT basket_id) + 99) // 100) AS s FROM e)
SELECT g AS chunk_id, count(DISTINCT basket_id)::BIGINT AS n_baskets,
       ((count(DISTINCT basket_id) * any_value(tot.s) + any_value(tot.n) - 1) // any_value(tot.n))::BIGINT AS local_support
FROM e, tot GROUP BY g"""

CHUNK_LOCAL_ITEMSETS_SQL = GROUPED_SETS_SQL_TEMPLATE.format(
    edges=_CHUNKED_EDGES_SQL,
    thresholds=f"SELECT chunk_id AS g, local_support AS s FROM ({CHUNK_THRESHOLDS_SQL})",
    group="chunk_id",
)

SON_CANDIDATES_SQL = f"""
SELECT itemset, any_value(size) AS size, count(DISTINCT chunk_id)::INT AS n_chunks
FROM ({CHUNK_LOCAL_ITEMSETS_SQL}) GROUP BY itemset"""

FREQUENT_BUSINESS_PAIRS_SQL = f"""
WITH e AS ({_EDGES_SQL}),
t AS (SELECT greatest(3, (count(DISTINCT basket_id) + 999) // 1000) AS s FROM e)
SELECT a.item AS business_a, b.item AS business_b, count(*)::BIGINT AS support
FROM e a JOIN e b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item HAVING count(*) >= (SELECT s FROM t)"""

MINE_SETS_PER_STATE_SQL = GROUPED_SETS_SQL_TEMPLATE.format(
    edges="""SELECT DISTINCT b.state AS g, r.user_id AS basket_id, r.business_id AS item
             FROM reviews r JOIN businesses b ON r.business_id = b.business_id
             WHERE r.user_id IS NOT NULL AND b.state IS NOT NULL""",
    thresholds=_PER_GROUP_THRESHOLD_SQL,
    group="state",
)

MINE_SETS_PER_YEAR_SQL = GROUPED_SETS_SQL_TEMPLATE.format(
    edges="""SELECT DISTINCT year(review_date)::INT AS g, user_id AS basket_id, business_id AS item
             FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND review_date IS NOT NULL""",
    thresholds=_PER_GROUP_THRESHOLD_SQL,
    group="year",
)

_BUSINESS_SETS_AT_SQL = """
WITH RECURSIVE edges AS ({edges}),
t AS (SELECT {threshold} AS s FROM edges),
grown(basket_id, itemset, last_item, support) AS (
  SELECT basket_id, [item], item, count(*) OVER (PARTITION BY item) FROM edges
  QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT s FROM t)
  UNION ALL
  SELECT g.basket_id, list_append(g.itemset, e.item), e.item, count(*) OVER (PARTITION BY g.itemset, e.item)
  FROM grown g JOIN edges e ON e.basket_id = g.basket_id AND e.item > g.last_item
  QUALIFY count(*) OVER (PARTITION BY g.itemset, e.item) >= (SELECT s FROM t)
)
SELECT DISTINCT itemset, len(itemset)::INT AS size, support::BIGINT AS support FROM grown"""

_BUSINESS_SETS_SQL = _BUSINESS_SETS_AT_SQL.format(
    edges=_EDGES_SQL, threshold="greatest(10, (count(DISTINCT basket_id) + 99) // 100)"
)

SUPPORT_THRESHOLD_SWEEP_SQL = f"""
WITH f AS ({_BUSINESS_SETS_AT_SQL.format(edges=_EDGES_SQL, threshold="greatest(10, (count(DISTINCT basket_id) + 199) // 200)")}),
n AS (SELECT count(DISTINCT basket_id) AS n FROM ({_EDGES_SQL})),
d AS (SELECT d::INT AS divisor, greatest(10, (n + d - 1) // d)::BIGINT AS s FROM n, (VALUES (25), (50), (100), (200)) v(d))
SELECT d.divisor, d.s AS support_threshold, f.size, count(*)::BIGINT AS n_itemsets
FROM d JOIN f ON f.support >= d.s GROUP BY d.divisor, d.s, f.size"""

MAXIMAL_FREQUENT_SETS_SQL = f"""
WITH f AS ({_BUSINESS_SETS_SQL})
SELECT * FROM f a WHERE NOT EXISTS (
  SELECT 1 FROM f b WHERE b.size > a.size AND list_has_all(b.itemset, a.itemset))"""

CLOSED_FREQUENT_SETS_SQL = f"""
WITH f AS ({_BUSINESS_SETS_SQL})
SELECT * FROM f a WHERE NOT EXISTS (
  SELECT 1 FROM f b WHERE b.size > a.size AND b.support = a.support AND list_has_all(b.itemset, a.itemset))"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({_BUSINESS_SETS_SQL}), n AS (SELECT count(DISTINCT basket_id) AS n FROM ({_EDGES_SQL})),
r AS (
  SELECT x.itemset AS antecedent, list_filter(w.itemset, lambda e: NOT list_contains(x.itemset, e)) AS consequent,
         w.support, w.support::DOUBLE / x.support AS confidence
  FROM f w JOIN f x ON x.size < w.size AND list_has_all(w.itemset, x.itemset)
  WHERE w.size >= 2
)
SELECT r.antecedent, r.consequent, r.support, r.confidence, r.confidence * n.n / y.support AS lift
FROM r JOIN f y ON y.itemset = r.consequent, n
WHERE r.confidence >= 0.5"""

APRIORI_LEVELS_SQL = f"""
WITH f AS ({_BUSINESS_SETS_SQL}),
gen AS (
  SELECT DISTINCT list_append(a.itemset, b.itemset[len(b.itemset)]) AS itemset
  FROM f a JOIN f b ON a.size = b.size AND a.size >= 2
   AND a.itemset[1:len(a.itemset) - 1] = b.itemset[1:len(b.itemset) - 1]
   AND a.itemset[len(a.itemset)] < b.itemset[len(b.itemset)]
),
sub AS (SELECT itemset, list_concat(itemset[1:i - 1], itemset[i + 1:]) AS s FROM gen, range(1, len(itemset) + 1) r(i)),
ck AS (
  SELECT len(itemset) AS size, count(*) AS n FROM (
    SELECT itemset FROM sub WHERE s IN (SELECT itemset FROM f) GROUP BY itemset HAVING count(*) = len(itemset)
  ) GROUP BY 1
),
sizes AS (SELECT unnest(range(1, coalesce((SELECT max(size) FROM f), 0) + 2)) AS size)
SELECT size::INT AS size,
       (CASE WHEN size = 1 THEN (SELECT count(DISTINCT item) FROM ({_EDGES_SQL}))
             WHEN size = 2 THEN (SELECT count(*) * (count(*) - 1) // 2 FROM f WHERE f.size = 1)
             ELSE coalesce((SELECT n FROM ck WHERE ck.size = sizes.size), 0) END)::BIGINT AS n_candidates,
       coalesce((SELECT count(*) FROM f WHERE f.size = sizes.size), 0)::BIGINT AS n_frequent
FROM sizes"""

_CATEGORY_EDGES_SQL = r"""
SELECT DISTINCT business_id AS basket_id, category AS item FROM (
  SELECT business_id,
         regexp_replace(unnest(string_split(categories, ',')),
                        '^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS category
  FROM businesses WHERE categories IS NOT NULL
) WHERE category <> ''"""

MINE_CATEGORY_SETS_SQL = _BUSINESS_SETS_AT_SQL.format(
    edges=_CATEGORY_EDGES_SQL, threshold="greatest(10, (count(DISTINCT basket_id) + 99) // 100)"
)

_STATE_EDGES_SQL = """
SELECT DISTINCT r.user_id AS basket_id, r.business_id AS item
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE b.state = 'NV' AND r.user_id IS NOT NULL"""

MINE_STATE_ACTIVE_USER_SETS_SQL = _BUSINESS_SETS_AT_SQL.format(
    edges=f"""SELECT * FROM ({_STATE_EDGES_SQL}) WHERE basket_id IN (
              SELECT basket_id FROM ({_STATE_EDGES_SQL}) GROUP BY basket_id HAVING count(*) > 10)""",
    threshold="greatest(10, (count(DISTINCT basket_id) + 99) // 100)",
)

_STATE_FREQUENT_BUSINESSES_SQL = f"""
SELECT b.* FROM businesses b WHERE b.business_id IN (
  SELECT item FROM ({_STATE_EDGES_SQL}) GROUP BY item
  HAVING count(*) >= (SELECT greatest(10, (count(DISTINCT basket_id) + 99) // 100) FROM ({_STATE_EDGES_SQL})))"""

PROFILE_MINED_STATE_CATEGORIES_SQL = rf"""
WITH c AS (
  SELECT category, count(*)::BIGINT AS n FROM (
    SELECT regexp_replace(unnest(string_split(categories, ',')),
                          '^[\s\v\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+|[\s\v\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+$', '', 'g') AS category
    FROM ({_STATE_FREQUENT_BUSINESSES_SQL}) WHERE categories IS NOT NULL
  ) GROUP BY category
)
SELECT row_number() OVER (ORDER BY n DESC, category)::INT AS rank, category, n
FROM c ORDER BY n DESC, category LIMIT 10"""

PROFILE_MINED_STATE_PLACES_SQL = f"""
WITH c AS (SELECT state, city, count(*)::BIGINT AS n FROM ({_STATE_FREQUENT_BUSINESSES_SQL}) GROUP BY state, city)
SELECT row_number() OVER (ORDER BY n DESC, state NULLS LAST, city NULLS LAST)::INT AS rank, state, city, n
FROM c ORDER BY n DESC, state NULLS LAST, city NULLS LAST LIMIT 10"""

FREQUENT_SETS_PER_CITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT state, city, user_id, business_id FROM reviews JOIN businesses USING (business_id)
  WHERE user_id IS NOT NULL AND state IS NOT NULL
), t AS (
  SELECT state, city, greatest(10, (count(DISTINCT user_id) + 99) // 100) AS s FROM e GROUP BY ALL
), single AS (
  SELECT e.state, e.city, business_id FROM e JOIN t USING (state) WHERE e.city IS NOT DISTINCT FROM t.city
  GROUP BY ALL HAVING count(*) >= any_value(s)
), f AS (
  SELECT e.* FROM e JOIN single USING (state, business_id) WHERE e.city IS NOT DISTINCT FROM single.city
), sets AS (
  SELECT state, city, user_id, [business_id] AS itemset FROM f
  UNION ALL
  SELECT f.state, f.city, f.user_id, list_append(itemset, business_id)
  FROM sets JOIN f ON f.state = sets.state AND f.city IS NOT DISTINCT FROM sets.city
    AND f.user_id = sets.user_id AND business_id > itemset[-1]
)
SELECT sets.state, sets.city, itemset, len(itemset)::INT AS size, count(*)::BIGINT AS support
FROM sets JOIN t ON t.state = sets.state AND t.city IS NOT DISTINCT FROM sets.city
GROUP BY ALL HAVING count(*) >= any_value(s)"""
