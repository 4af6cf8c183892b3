"""Itemset report files: reading them back into itemsets and writing them.

A report is the heading ``Candidates: ``, a blank line, one line per itemset
size with the candidate itemsets, then ``Frequent Itemsets: ``, a blank line
and one line per size with the frequent itemsets; each size line is followed
by a blank line. An itemset is written ``('a')`` or ``('a', 'b')``.

Reading is tolerant: separators, spaces and carriage returns between groups
do not matter, a body without headings is all frequent, and an unclosed group
at a cut-off end is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.functions.itemsets import canonical, render_level

CANDIDATES_HEADING = "Candidates:"
FREQUENT_HEADING = "Frequent Itemsets:"
CANDIDATES = "candidates"
FREQUENT = "frequent"
SECTION_TITLES = {CANDIDATES: "Candidates", FREQUENT: "Frequent Itemsets"}

_GROUP = r"\(([^()]*)\)"  # a complete parenthesized group
_QUOTED = r"'([^']*)'"  # the text between a pair of apostrophes


def _after(body: Column, pos: Column, heading: str) -> Column:
    return F.substr(body, pos + F.lit(len(heading)))


def section_texts(body: Column) -> tuple[Column, Column]:
    """The candidate and frequent parts of a report body."""
    cpos = F.instr(body, CANDIDATES_HEADING)
    fpos = F.instr(body, FREQUENT_HEADING)
    frequent = (
        F.when(fpos > 0, _after(body, fpos, FREQUENT_HEADING))
        .when(cpos == 0, body)
        .otherwise(F.lit(""))
    )
    start = cpos + F.lit(len(CANDIDATES_HEADING))
    candidates = (
        F.when(cpos == 0, F.lit(""))
        .when(fpos > cpos, F.substr(body, start, fpos - start))
        .otherwise(F.substr(body, start))
    )
    return candidates, frequent


def itemsets_in(text: Column) -> Column:
    """The itemsets written in a piece of report text, as canonical arrays."""
    groups = F.regexp_extract_all(text, F.lit(_GROUP), 1)
    return F.transform(groups, lambda g: canonical(F.regexp_extract_all(g, F.lit(_QUOTED), 1)))


def read_report_itemsets(reports: DataFrame, id_col: str = "report_id", body_col: str = "body") -> DataFrame:
    """``(report_id, section, itemset, size)``: one row per report, section and distinct itemset."""
    candidates, frequent = section_texts(F.col(body_col))
    sections = reports.select(
        F.col(id_col).alias("report_id"),
        F.explode(
            F.array(
                F.struct(F.lit(CANDIDATES).alias("section"), candidates.alias("text")),
                F.struct(F.lit(FREQUENT).alias("section"), frequent.alias("text")),
            )
        ).alias("s"),
    )
    return (
        sections.select("report_id", "s.section", F.explode(itemsets_in(F.col("s.text"))).alias("itemset"))
        .where(F.size("itemset") > 0)
        .distinct()
        .select("report_id", "section", "itemset", F.size("itemset").cast("int").alias("size"))
    )


def frequent_report_itemsets(reports: DataFrame) -> DataFrame:
    """``(report_id, itemset, size)`` of the frequent sections only."""
    return read_report_itemsets(reports).where(F.col("section") == FREQUENT).drop("section")


def report_lines(itemsets: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., section, size, line)``: one rendered line per section and itemset size.

    ``itemsets`` holds ``(keys..., section, itemset)`` with ``section`` one of
    ``'candidates'`` and ``'frequent'``; ``line`` lists that size's itemsets in
    canonical order, and the output section is the heading's title.
    """
    title = F.when(F.col("section") == CANDIDATES, F.lit(SECTION_TITLES[CANDIDATES])).otherwise(
        F.lit(SECTION_TITLES[FREQUENT])
    )
    return (
        itemsets.groupBy(*keys, "section", F.size("itemset").cast("int").alias("size"))
        .agg(F.collect_list("itemset").alias("itemsets"))
        .select(*keys, title.alias("section"), "size", render_level(F.col("itemsets")).alias("line"))
    )


# The text of a report without itemsets, less its last line feed, which the text writer adds.
EMPTY_REPORT = f"{SECTION_TITLES[CANDIDATES]}: \n\n{SECTION_TITLES[FREQUENT]}: \n"


def report_bodies(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., body)``: whole report texts from :func:`report_lines` rows.

    Both headings are always written; each line is followed by a blank line
    and line ends are LF. The last line feed is left off because the text
    writer adds one per row.
    """
    order = F.struct(
        (F.col("section") != SECTION_TITLES[CANDIDATES]).alias("after_candidates"), F.col("size")
    )
    ranked = lines.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("section"), F.col("line")))).alias("ls")
    )

    def section(title: str) -> Column:
        picked = F.filter(F.col("ls"), lambda x: x["section"] == title)
        body = F.array_join(F.transform(picked, lambda x: F.concat(x["line"], F.lit("\n\n"))), "")
        return F.concat(F.lit(f"{title}: \n\n"), body)

    text = F.concat(section(SECTION_TITLES[CANDIDATES]), section(SECTION_TITLES[FREQUENT]))
    return ranked.select(*keys, F.regexp_replace(text, r"\n\z", "").alias("body"))


def check_writable_ids(itemsets: DataFrame) -> DataFrame:
    """Fail the job on an id that the report format cannot hold.

    Apostrophes, commas, parentheses and backslashes would change how the
    text reads back.
    """
    bad = F.exists("itemset", lambda x: x.rlike(r"[',()\\]"))
    return itemsets.withColumn(
        "itemset",
        F.when(bad, F.raise_error(F.concat(F.lit("cannot write itemset "), F.array_join("itemset", ","))))
        .otherwise(F.col("itemset")),
    )


def write_report_texts(bodies: DataFrame, path: str, keys: list[str]) -> None:
    """Write each report body as its own text file, one folder per key value."""
    if keys:
        writer = bodies.repartition(*keys).write.partitionBy(*keys)
    else:
        writer = bodies.coalesce(1).write
    writer.mode("errorifexists").option("lineSep", "\n").text(path)
