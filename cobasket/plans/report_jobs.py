"""Jobs over saved itemset reports: reading, validating, re-checking and profiling them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.functions.thresholds import support_threshold
from cobasket.operators.baskets import count_baskets, user_edges
from cobasket.operators.candidates import closure_violations, extend_candidates
from cobasket.operators.containment import containing_baskets, itemset_support
from cobasket.operators.profiling import category_counts, category_ranking, place_counts, place_ranking, top_k
from cobasket.plans.common import output_folder, save_table
from cobasket.plans.profiles import STRIP_TEMPLATE
from cobasket.runtime import cut_lineage
from cobasket.sources import tables
from cobasket.sources.reports import (
    CANDIDATES_HEADING,
    EMPTY_REPORT,
    FREQUENT_HEADING,
    frequent_report_itemsets,
    read_report_itemsets as parse_reports,
    report_bodies,
    report_lines,
    write_report_texts,
)


def read_report_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved report read back into itemsets, labelled by section."""
    return parse_reports(tables.saved_reports(spark, folder))


def report_itemsets_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per report, section and size: the itemsets in canonical order and their number."""
    return (
        read_report_itemsets(spark, folder)
        .groupBy("report_id", "section", "size")
        .agg(F.array_sort(F.collect_list("itemset")).alias("itemsets"))
        .select("report_id", "section", "size", F.size("itemsets").cast("long").alias("n_itemsets"), "itemsets")
    )


def sort_report_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The 1-based position of each itemset within its report, section and size."""
    w = Window.partitionBy("report_id", "section", "size").orderBy("itemset")
    return read_report_itemsets(spark, folder).select(
        "report_id", "section", "size", F.row_number().over(w).cast("int").alias("position"), "itemset"
    )


def report_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct ids of each report's frequent itemsets, with how many itemsets hold each."""
    frequent = frequent_report_itemsets(tables.saved_reports(spark, folder))
    return (
        frequent.select("report_id", F.explode("itemset").alias("item"))
        .groupBy("report_id", "item")
        .agg(F.count(F.lit(1)).alias("n_itemsets"))
    )


def report_section_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets present in only one of the two sections of a report that has both headings."""
    reports = tables.saved_reports(spark, folder).where(
        (F.instr("body", CANDIDATES_HEADING) > 0) & (F.instr("body", FREQUENT_HEADING) > 0)
    )
    return (
        parse_reports(reports)
        .groupBy("report_id", "itemset")
        .agg(F.collect_set("section").alias("sections"))
        .where(F.size("sections") == 1)
        .select("report_id", "itemset", F.element_at("sections", 1).alias("only_in"))
    )


def report_closure_violations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Frequent itemsets whose one-smaller subsets are missing from the report, as a validation table."""
    frequent = frequent_report_itemsets(tables.saved_reports(spark, folder))
    found = closure_violations(frequent, ["report_id"])
    return save_table(found, output_folder(spark, "report_closure", out_dir) + "/violations")


def extend_report_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per report, the next-size candidates all of whose subsets are frequent in it."""
    frequent = frequent_report_itemsets(tables.saved_reports(spark, folder))
    return extend_candidates(frequent, ["report_id"])


def _report_items(spark: SparkSession, folder: str) -> DataFrame:
    frequent = frequent_report_itemsets(tables.saved_reports(spark, folder))
    return frequent.select("report_id", F.explode("itemset").alias("business_id")).distinct()


def report_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Business records whose id appears in any report's frequent itemsets."""
    items = _report_items(spark, folder).select("business_id")
    return tables.businesses(spark, folder, ["business_id", "state", "city", "categories"]).join(
        items, "business_id", "left_semi"
    )


def _reported_businesses(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """``(report_id, columns...)``: each business once per report naming it."""
    items = _report_items(spark, folder)
    return items.join(tables.businesses(spark, folder, ["business_id", *columns]), "business_id")


def profile_report_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per report, the ten most common categories of the businesses in its frequent itemsets."""
    found = _reported_businesses(spark, folder, ["categories"])
    counts = category_counts(found, keys=["report_id"])
    return top_k(counts, category_ranking(), k, ["report_id"]).select("report_id", "rank", "category", "n")


def profile_report_places(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per report, the ten most common (state, city) places of the businesses in its frequent itemsets."""
    found = _reported_businesses(spark, folder, ["state", "city"])
    counts = place_counts(found, keys=["report_id"])
    return top_k(counts, place_ranking(), k, ["report_id"]).select("report_id", "rank", "state", "city", "n")


def _review_edges(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(user_edges(tables.reviews(spark, folder, ["user_id", "business_id"])))


def report_itemset_support(spark: SparkSession, folder: str) -> DataFrame:
    """Exact support, over today's user baskets, of every itemset any report lists as frequent."""
    frequent = frequent_report_itemsets(tables.saved_reports(spark, folder))
    return itemset_support(_review_edges(spark, folder), frequent)


def baskets_containing_report_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every user basket holding a reported frequent itemset."""
    frequent = frequent_report_itemsets(tables.saved_reports(spark, folder))
    return containing_baskets(_review_edges(spark, folder), frequent)


def report_itemsets_still_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's frequent itemsets with their support today and whether it still reaches s."""
    frequent = frequent_report_itemsets(tables.saved_reports(spark, folder))
    edges = _review_edges(spark, folder)
    s = support_threshold(count_baskets(edges))
    support = itemset_support(edges, frequent).select("itemset", "support")
    return (
        frequent.join(support, "itemset", "left")
        .select("report_id", "itemset", F.coalesce("support", F.lit(0)).cast("long").alias("support"))
        .withColumn("still_frequent", F.col("support") >= s)
    )


def rewrite_reports_canonical(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every report's lines in canonical form; one canonical text file per report is written, also for reports without itemsets."""
    lines = report_lines(read_report_itemsets(spark, folder), ["report_id"])
    lines = cut_lineage(lines)
    path = output_folder(spark, "canonical_reports", out_dir) + "/reports"
    reports = tables.saved_reports(spark, folder).select("report_id")
    bodies = reports.join(report_bodies(lines, ["report_id"]), "report_id", "left").withColumn(
        "body", F.coalesce("body", F.lit(EMPTY_REPORT))
    )
    write_report_texts(bodies, path, ["report_id"])
    return lines



# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

READ_REPORT_ITEMSETS_SQL = r"""
WITH r AS (
  SELECT report_id, body, instr(body, 'Candidates:') AS cp, instr(body, 'Frequent Itemsets:') AS fp
  FROM saved_reports
), s AS (
  SELECT report_id, 'candidates' AS section,
         CASE WHEN cp = 0 THEN '' WHEN fp > cp THEN substr(body, cp + 11, fp - cp - 11)
              ELSE substr(body, cp + 11) END AS text
  FROM r
  UNION ALL
  SELECT report_id, 'frequent',
         CASE WHEN fp > 0 THEN substr(body, fp + 18) WHEN cp = 0 THEN body ELSE '' END
  FROM r
), g AS (
  SELECT report_id, section, unnest(regexp_extract_all(text, '\(([^()]*)\)', 1)) AS grp FROM s
), i AS (
  SELECT report_id, section, list_sort(list_distinct(regexp_extract_all(grp, '''([^'']*)''', 1))) AS itemset
  FROM g
)
SELECT DISTINCT report_id, section, itemset, len(itemset)::INT AS size FROM i WHERE len(itemset) > 0"""

_FREQUENT_SQL = f"""
SELECT report_id, itemset, size FROM ({READ_REPORT_ITEMSETS_SQL}) WHERE section = 'frequent'"""

REPORT_ITEMSETS_BY_SIZE_SQL = f"""
SELECT report_id, section, size, count(*)::BIGINT AS n_itemsets, list(itemset ORDER BY itemset) AS itemsets
FROM ({READ_REPORT_ITEMSETS_SQL}) GROUP BY report_id, section, size"""

SORT_REPORT_ITEMSETS_SQL = f"""
SELECT report_id, section, size,
       row_number() OVER (PARTITION BY report_id, section, size ORDER BY itemset)::INT AS position, itemset
FROM ({READ_REPORT_ITEMSETS_SQL})"""

REPORT_DISTINCT_ITEMS_SQL = f"""
SELECT report_id, item, count(*)::BIGINT AS n_itemsets
FROM (SELECT report_id, unnest(itemset) AS item FROM ({_FREQUENT_SQL})) GROUP BY report_id, item"""

REPORT_SECTION_DIFFERENCES_SQL = f"""
SELECT report_id, itemset, min(section) AS only_in
FROM ({READ_REPORT_ITEMSETS_SQL})
WHERE report_id IN (SELECT report_id FROM saved_reports
                    WHERE instr(body, 'Candidates:') > 0 AND instr(body, 'Frequent Itemsets:') > 0)
GROUP BY report_id, itemset HAVING count(*) = 1"""

_ONE_SMALLER_SQL = """
SELECT report_id, itemset, list_concat(itemset[1:i - 1], itemset[i + 1:]) AS missing_subset
FROM ({source}), range(1, len(itemset) + 1) r(i) WHERE len(itemset) >= 2"""

REPORT_CLOSURE_VIOLATIONS_SQL = f"""
WITH f AS ({_FREQUENT_SQL}), sub AS ({_ONE_SMALLER_SQL.format(source="SELECT * FROM f")})
SELECT * FROM sub
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.report_id = sub.report_id AND f.itemset = sub.missing_subset)"""

EXTEND_REPORT_CANDIDATES_SQL = f"""
WITH f AS ({_FREQUENT_SQL}),
c AS (
  SELECT DISTINCT a.report_id, list_append(a.itemset, b.itemset[len(b.itemset)]) AS itemset
  FROM f a JOIN f b ON a.report_id = b.report_id AND a.size = b.size
   AND a.itemset[1:len(a.itemset) - 1] = b.itemset[1:len(b.itemset) - 1]
   AND a.itemset[len(a.itemset)] < b.itemset[len(b.itemset)]
),
sub AS ({_ONE_SMALLER_SQL.format(source="SELECT * FROM c")})
SELECT report_id, itemset, len(itemset)::INT AS size FROM sub
WHERE EXISTS (SELECT 1 FROM f WHERE f.report_id = sub.report_id AND f.itemset = sub.missing_subset)
GROUP BY report_id, itemset HAVING count(*) = len(itemset)"""

_REPORT_ITEMS_SQL = f"""
SELECT DISTINCT report_id, unnest(itemset) AS business_id FROM ({_FREQUENT_SQL})"""

REPORT_BUSINESSES_SQL = f"""
SELECT business_id, state, city, categories FROM businesses
WHERE business_id IN (SELECT business_id FROM ({_REPORT_ITEMS_SQL}))"""

PROFILE_REPORT_CATEGORIES_SQL = f"""
WITH t AS (
  SELECT i.report_id, {STRIP_TEMPLATE.format(x="unnest(string_split(b.categories, ','))")} AS category
  FROM ({_REPORT_ITEMS_SQL}) i JOIN businesses b USING (business_id) WHERE b.categories IS NOT NULL
), c AS (SELECT report_id, category, count(*)::BIGINT AS n FROM t GROUP BY report_id, category)
SELECT report_id, rank::INT AS rank, category, n FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY n DESC, category) AS rank FROM c
) WHERE rank <= 10"""

PROFILE_REPORT_PLACES_SQL = f"""
WITH c AS (
  SELECT i.report_id, b.state, b.city, count(*)::BIGINT AS n
  FROM ({_REPORT_ITEMS_SQL}) i JOIN businesses b USING (business_id) GROUP BY i.report_id, b.state, b.city
)
SELECT report_id, rank::INT AS rank, state, city, n FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY n DESC, state NULLS LAST, city NULLS LAST) AS rank
  FROM c
) WHERE rank <= 10"""

_EDGES_SQL = """
SELECT DISTINCT user_id AS basket_id, business_id AS item FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""

BASKETS_CONTAINING_REPORT_ITEMSETS_SQL = f"""
WITH s AS (SELECT DISTINCT itemset FROM ({_FREQUENT_SQL})),
m AS (SELECT itemset, unnest(itemset) AS item FROM s)
SELECT m.itemset, e.basket_id FROM m JOIN ({_EDGES_SQL}) e USING (item)
GROUP BY m.itemset, e.basket_id HAVING count(*) = len(m.itemset)"""

REPORT_ITEMSET_SUPPORT_SQL = f"""
SELECT itemset, len(itemset)::INT AS size, count(*)::BIGINT AS support
FROM ({BASKETS_CONTAINING_REPORT_ITEMSETS_SQL}) GROUP BY itemset"""

REPORT_ITEMSETS_STILL_FREQUENT_SQL = f"""
WITH sup AS ({REPORT_ITEMSET_SUPPORT_SQL}),
t AS (SELECT greatest(10, (count(DISTINCT basket_id) + 99) // 100) AS s FROM ({_EDGES_SQL}))
SELECT f.report_id, f.itemset, coalesce(sup.support, 0)::BIGINT AS support,
       coalesce(sup.support, 0) >= (SELECT s FROM t) AS still_frequent
FROM ({_FREQUENT_SQL}) f LEFT JOIN sup USING (itemset)"""

REWRITE_REPORTS_CANONICAL_SQL = f"""
SELECT report_id, CASE section WHEN 'candidates' THEN 'Candidates' ELSE 'Frequent Itemsets' END AS section, size,
       string_agg('(''' || array_to_string(itemset, ''', ''') || ''')', ',' ORDER BY itemset) AS line
FROM ({READ_REPORT_ITEMSETS_SQL}) GROUP BY report_id, section, size"""
