"""Each job against the DuckDB SQL that states its result, on the small and the odd tables."""

from __future__ import annotations

import pytest

from cobasket.plans import extraction as ex
from cobasket.plans import mining_variants as mv
from cobasket.plans import pair_file_jobs as pf
from cobasket.plans import profiles as pr
from cobasket.plans import report_jobs as rj
from cobasket.plans import review_mining as rm
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "user_baskets": (rm.user_baskets, rm.USER_BASKETS_SQL),
    "business_baskets": (rm.business_baskets, rm.BUSINESS_BASKETS_SQL),
    "active_user_baskets": (rm.active_user_baskets, rm.ACTIVE_USER_BASKETS_SQL),
    "basket_counts": (rm.basket_counts, rm.BASKET_COUNTS_SQL),
    "basket_size_histogram": (rm.basket_size_histogram, rm.BASKET_SIZE_HISTOGRAM_SQL),
    "frequent_businesses": (rm.frequent_businesses, rm.FREQUENT_BUSINESSES_SQL),
    "frequent_users": (rm.frequent_users, rm.FREQUENT_USERS_SQL),
    "mine_review_business_sets": (rm.mine_review_business_sets, rm.BUSINESS_SETS_SQL),
    "mine_review_user_sets": (rm.mine_review_user_sets, rm.USER_SETS_SQL),
    "mine_review_active_user_sets": (rm.mine_review_active_user_sets, rm.ACTIVE_USER_SETS_SQL),
    "read_pair_lines": (pf.read_pair_lines, pf.READ_PAIR_LINES_SQL),
    "drop_pair_header_rows": (pf.drop_pair_header_rows, pf.DROP_PAIR_HEADER_ROWS_SQL),
    "quarantine_pair_lines": (pf.quarantine_pair_lines, pf.QUARANTINE_PAIR_LINES_SQL),
    "write_pairs_csv": (pf.write_pairs_csv, pf.WRITE_PAIRS_CSV_SQL),
    "mine_business_sets": (pf.mine_business_sets, pf.PAIR_BUSINESS_SETS_SQL),
    "mine_user_sets": (pf.mine_user_sets, pf.PAIR_USER_SETS_SQL),
    "mine_active_user_sets": (pf.mine_active_user_sets, pf.PAIR_ACTIVE_USER_SETS_SQL),
    "mining_report_text": (pf.mining_report_text, pf.MINING_REPORT_TEXT_SQL),
    "read_report_itemsets": (rj.read_report_itemsets, rj.READ_REPORT_ITEMSETS_SQL),
    "report_itemsets_by_size": (rj.report_itemsets_by_size, rj.REPORT_ITEMSETS_BY_SIZE_SQL),
    "sort_report_itemsets": (rj.sort_report_itemsets, rj.SORT_REPORT_ITEMSETS_SQL),
    "report_distinct_items": (rj.report_distinct_items, rj.REPORT_DISTINCT_ITEMS_SQL),
    "report_section_differences": (rj.report_section_differences, rj.REPORT_SECTION_DIFFERENCES_SQL),
    "report_closure_violations": (rj.report_closure_violations, rj.REPORT_CLOSURE_VIOLATIONS_SQL),
    "extend_report_candidates": (rj.extend_report_candidates, rj.EXTEND_REPORT_CANDIDATES_SQL),
    "report_businesses": (rj.report_businesses, rj.REPORT_BUSINESSES_SQL),
    "profile_report_categories": (rj.profile_report_categories, rj.PROFILE_REPORT_CATEGORIES_SQL),
    "profile_report_places": (rj.profile_report_places, rj.PROFILE_REPORT_PLACES_SQL),
    "report_itemset_support": (rj.report_itemset_support, rj.REPORT_ITEMSET_SUPPORT_SQL),
    "baskets_containing_report_itemsets": (
        rj.baskets_containing_report_itemsets,
        rj.BASKETS_CONTAINING_REPORT_ITEMSETS_SQL,
    ),
    "report_itemsets_still_frequent": (rj.report_itemsets_still_frequent, rj.REPORT_ITEMSETS_STILL_FREQUENT_SQL),
    "rewrite_reports_canonical": (rj.rewrite_reports_canonical, rj.REWRITE_REPORTS_CANONICAL_SQL),
    "filter_businesses_by_state": (ex.filter_businesses_by_state, ex.FILTER_BUSINESSES_BY_STATE_SQL),
    "join_reviews_to_businesses": (ex.join_reviews_to_businesses, ex.JOIN_REVIEWS_TO_BUSINESSES_SQL),
    "orphan_reviews": (ex.orphan_reviews, ex.ORPHAN_REVIEWS_SQL),
    "extract_state_pairs": (ex.extract_state_pairs, ex.EXTRACT_STATE_PAIRS_SQL),
    "extract_pairs_per_state": (ex.extract_pairs_per_state, ex.EXTRACT_PAIRS_PER_STATE_SQL),
    "read_review_json": (ex.read_review_json, ex.READ_REVIEW_JSON_SQL),
    "read_business_json": (ex.read_business_json, ex.READ_BUSINESS_JSON_SQL),
    "quarantine_json_lines": (ex.quarantine_json_lines, ex.QUARANTINE_JSON_LINES_SQL),
    "extract_state_pairs_from_json": (ex.extract_state_pairs_from_json, ex.EXTRACT_STATE_PAIRS_FROM_JSON_SQL),
    "latest_review_versions": (ex.latest_review_versions, ex.LATEST_REVIEW_VERSIONS_SQL),
    "explode_business_categories": (pr.explode_business_categories, pr.EXPLODE_BUSINESS_CATEGORIES_SQL),
    "category_counts": (pr.category_counts, pr.CATEGORY_COUNTS_SQL),
    "place_counts": (pr.place_counts, pr.PLACE_COUNTS_SQL),
    "top_categories": (pr.top_categories, pr.TOP_CATEGORIES_SQL),
    "top_places": (pr.top_places, pr.TOP_PLACES_SQL),
    "apriori_levels": (mv.apriori_levels, mv.APRIORI_LEVELS_SQL),
    "chunk_thresholds": (mv.chunk_thresholds, mv.CHUNK_THRESHOLDS_SQL),
    "chunk_local_itemsets": (mv.chunk_local_itemsets, mv.CHUNK_LOCAL_ITEMSETS_SQL),
    "son_candidates": (mv.son_candidates, mv.SON_CANDIDATES_SQL),
    "frequent_sets_per_city": (mv.frequent_sets_per_city, mv.FREQUENT_SETS_PER_CITY_SQL),
    "frequent_business_pairs": (mv.frequent_business_pairs, mv.FREQUENT_BUSINESS_PAIRS_SQL),
    "mine_sets_per_state": (mv.mine_sets_per_state, mv.MINE_SETS_PER_STATE_SQL),
    "mine_sets_per_year": (mv.mine_sets_per_year, mv.MINE_SETS_PER_YEAR_SQL),
    "support_threshold_sweep": (mv.support_threshold_sweep, mv.SUPPORT_THRESHOLD_SWEEP_SQL),
    "maximal_frequent_sets": (mv.maximal_frequent_sets, mv.MAXIMAL_FREQUENT_SETS_SQL),
    "closed_frequent_sets": (mv.closed_frequent_sets, mv.CLOSED_FREQUENT_SETS_SQL),
    "association_rules": (mv.association_rules, mv.ASSOCIATION_RULES_SQL),
    "mine_category_sets": (mv.mine_category_sets, mv.MINE_CATEGORY_SETS_SQL),
    "mine_state_active_user_sets": (mv.mine_state_active_user_sets, mv.MINE_STATE_ACTIVE_USER_SETS_SQL),
    "profile_mined_state_categories": (mv.profile_mined_state_categories, mv.PROFILE_MINED_STATE_CATEGORIES_SQL),
    "profile_mined_state_places": (mv.profile_mined_state_places, mv.PROFILE_MINED_STATE_PLACES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), duck_for(sf_dir), sql)


ODD = [
    "user_baskets",
    "basket_counts",
    "mine_review_business_sets",
    "mine_business_sets",
    "read_pair_lines",
    "quarantine_pair_lines",
    "read_report_itemsets",
    "extract_state_pairs",
    "latest_review_versions",
    "category_counts",
    "top_places",
    "read_review_json",
    "quarantine_json_lines",
]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)
