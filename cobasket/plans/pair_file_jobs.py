"""Jobs over delivered pair files: parsing, quarantine, CSV round trip and mining.

The pair files are one table of raw lines ``(file_name, line_no, line)``.
Mining them is the classic run: case 1 baskets per user, case 2 baskets per
business, optionally only users with more than k businesses, with the
threshold ``max(10, ceil(N / 100))``; it writes the itemset report text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import support_threshold
from cobasket.operators.baskets import basket_edges, count_baskets, keep_large_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.common import output_folder, save_table
from cobasket.plans.review_mining import DEFAULT_THRESHOLD_SQL, FREQUENT_SETS_SQL_TEMPLATE
from cobasket.runtime import cut_lineage
from cobasket.sources import tables
from cobasket.sources.pair_lines import (
    drop_header_rows,
    parse_pair_lines,
    quarantine_pair_lines as quarantined_lines,
    read_pairs_csv,
    write_pairs_csv as write_pairs,
)
from cobasket.sources.reports import CANDIDATES, FREQUENT, check_writable_ids, report_bodies, report_lines, write_report_texts


def read_pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed pairs of every well-formed line, header lines included."""
    return parse_pair_lines(tables.pair_files(spark, folder))


def drop_pair_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed pairs without any header row."""
    return drop_header_rows(read_pair_lines(spark, folder))


def quarantine_pair_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lines that give no pair, with the reason, written to their own table."""
    bad = quarantined_lines(tables.pair_files(spark, folder))
    return save_table(bad, output_folder(spark, "pair_quarantine", out_dir) + "/quarantine")


def write_pairs_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed pairs as a header CSV folder and return what reads back."""
    path = output_folder(spark, "pairs_csv", out_dir) + "/pairs"
    write_pairs(drop_pair_header_rows(spark, folder).select("user_id", "business_id"), path)
    return read_pairs_csv(spark, path)


@dataclass
class MiningRun:
    """A finished mining run: its itemsets, the lines it skipped and where the report is."""

    itemsets: DataFrame
    malformed_lines: int
    n_baskets: int
    min_support: int
    report_path: str


def mine_pair_lines(
    lines: DataFrame,
    case: int,
    out_dir: str,
    active_k: int | None = None,
    divisor: int = 100,
    floor: int = 10,
    method: str = "levelwise",
) -> MiningRun:
    """Mine raw pair lines end to end and write the itemset report.

    ``case`` 1 builds a basket of businesses per user, ``case`` 2 a basket of
    users per business. With ``active_k`` only baskets of more than that many
    distinct items are kept (case 1). Malformed lines are skipped and counted
    while the edges are built, in the same pass.
    """
    if case not in (1, 2):
        raise ValueError("case must be 1 (baskets per user) or 2 (baskets per business)")
    seen = Observation("pair_lines")
    observed = lines.observe(
        seen, F.count(F.when(~F.regexp_replace("line", r"\r\z", "").contains(","), 1)).alias("malformed")
    )
    pairs = drop_header_rows(parse_pair_lines(observed))
    key, item = ("user_id", "business_id") if case == 1 else ("business_id", "user_id")
    edges = basket_edges(pairs, key, item)
    if active_k is not None:
        edges = keep_large_baskets(edges, active_k)
    edges = cut_lineage(edges)
    malformed = int(seen.get["malformed"])
    n = count_baskets(edges)
    s = support_threshold(n, divisor, floor)
    itemsets = save_table(frequent_itemsets(edges, s, method=method), f"{out_dir}/itemsets")
    report_path = f"{out_dir}/report"
    write_mining_report(itemsets, itemsets, report_path)
    return MiningRun(itemsets, malformed, n, s, report_path)


def mining_report_lines(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """``(section, size, line)`` of a report from candidate and frequent itemsets."""
    both = check_writable_ids(
        candidates.select(F.lit(CANDIDATES).alias("section"), "itemset").unionByName(
            frequent.select(F.lit(FREQUENT).alias("section"), "itemset")
        )
    )
    return report_lines(both, [])


def write_mining_report(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write the whole report as one text file in folder ``path``."""
    write_report_texts(report_bodies(mining_report_lines(candidates, frequent), []), path, [])


def _run(spark: SparkSession, folder: str, name: str, case: int, active_k: int | None, out_dir: str | None) -> MiningRun:
    return mine_pair_lines(tables.pair_files(spark, folder), case, output_folder(spark, name, out_dir), active_k)


def mine_business_sets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Frequent business sets of the pair files (baskets per user)."""
    return _run(spark, folder, "pair_business_sets", 1, None, out_dir).itemsets


def mine_user_sets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Frequent user sets of the pair files (baskets per business)."""
    return _run(spark, folder, "pair_user_sets", 2, None, out_dir).itemsets


def mine_active_user_sets(spark: SparkSession, folder: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Frequent business sets among users with more than ``k`` distinct businesses."""
    return _run(spark, folder, "pair_active_user_sets", 1, k, out_dir).itemsets


def mining_report_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The report lines of a one-chunk run over the pair files; candidates equal the result."""
    run = _run(spark, folder, "pair_report", 1, None, out_dir)
    return mining_report_lines(run.itemsets, run.itemsets)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what each job returns; the tests compare the jobs with it.

_PAIR_FIELDS_SQL = r"""
SELECT file_name, line_no, line,
       string_split(replace(regexp_replace(line, '\r$', ''), '''', ''), ',') AS f
FROM pair_files"""

READ_PAIR_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS user_id, f[2] AS business_id FROM ({_PAIR_FIELDS_SQL}) WHERE len(f) >= 2"""

DROP_PAIR_HEADER_ROWS_SQL = f"""
SELECT * FROM ({READ_PAIR_LINES_SQL}) WHERE user_id <> 'user_id'"""

QUARANTINE_PAIR_LINES_SQL = r"""
SELECT file_name, line_no, line,
       CASE WHEN regexp_replace(line, '\r$', '') = '' THEN 'blank' ELSE 'one_field' END AS reason
FROM pair_files WHERE NOT contains(regexp_replace(line, '\r$', ''), ',')"""

WRITE_PAIRS_CSV_SQL = f"""
SELECT user_id, business_id FROM ({DROP_PAIR_HEADER_ROWS_SQL})"""

_PAIR_USER_EDGES_SQL = f"""
SELECT DISTINCT user_id AS basket_id, business_id AS item FROM ({DROP_PAIR_HEADER_ROWS_SQL})"""

_PAIR_BUSINESS_EDGES_SQL = f"""
SELECT DISTINCT business_id AS basket_id, user_id AS item FROM ({DROP_PAIR_HEADER_ROWS_SQL})"""

_PAIR_ACTIVE_EDGES_SQL = f"""
SELECT * FROM ({_PAIR_USER_EDGES_SQL}) WHERE basket_id IN (
  SELECT basket_id FROM ({_PAIR_USER_EDGES_SQL}) GROUP BY basket_id HAVING count(*) > 10)"""


def _sets_sql(edges: str) -> str:
    return FREQUENT_SETS_SQL_TEMPLATE.format(edges=edges, threshold=DEFAULT_THRESHOLD_SQL)


PAIR_BUSINESS_SETS_SQL = _sets_sql(_PAIR_USER_EDGES_SQL)
PAIR_USER_SETS_SQL = _sets_sql(_PAIR_BUSINESS_EDGES_SQL)
PAIR_ACTIVE_USER_SETS_SQL = _sets_sql(_PAIR_ACTIVE_EDGES_SQL)

MINING_REPORT_TEXT_SQL = f"""
WITH f AS ({PAIR_BUSINESS_SETS_SQL})
SELECT s.section, f.size,
       string_agg('(''' || array_to_string(f.itemset, ''', ''') || ''')', ',' ORDER BY f.itemset) AS line
FROM f, (VALUES ('Candidates'), ('Frequent Itemsets')) s(section)
GROUP BY s.section, f.size"""
