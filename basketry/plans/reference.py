"""Reference SQL of every query whose result SQL can state, by query name."""

from __future__ import annotations

from basketry.plans import crm_sql, customers_sql, retail_sql


def reference_sql() -> dict[str, str]:
    """DuckDB SQL, over tables registered under their names, for each query it can state."""
    return {
        "retail_rename": retail_sql.RETAIL_RENAME_SQL,
        "retail_types": retail_sql.RETAIL_TYPES_SQL,
        "retail_flags": retail_sql.RETAIL_FLAGS_SQL,
        "retail_dedup": retail_sql.RETAIL_DEDUP_SQL,
        "build_retail_transactions": retail_sql.TRANSACTIONS_SQL,
        "parquet_roundtrip": retail_sql.TRANSACTIONS_SQL,
        "retail_build_summary": retail_sql.RETAIL_BUILD_SUMMARY_SQL,
        "net_returns": retail_sql.NET_RETURNS_SQL,
        "retail_sheet_profile": retail_sql.RETAIL_SHEET_PROFILE_SQL,
        "retail_null_profile": retail_sql.RETAIL_NULL_PROFILE_SQL,
        "retail_overview": retail_sql.RETAIL_OVERVIEW_SQL,
        "retail_quality": retail_sql.RETAIL_QUALITY_SQL,
        "duplicate_summary": retail_sql.DUPLICATE_SUMMARY_SQL,
        "duplicate_histogram": retail_sql.DUPLICATE_HISTOGRAM_SQL,
        "customer_recurrence": retail_sql.CUSTOMER_RECURRENCE_SQL,
        "inactivity_labels": retail_sql.INACTIVITY_LABELS_SQL,
        "inactivity_rates": retail_sql.INACTIVITY_RATES_SQL,
        "build_customer_features": customers_sql.BUILD_CUSTOMER_FEATURES_SQL,
        "build_customer_scoring": customers_sql.BUILD_CUSTOMER_SCORING_SQL,
        "retail_customer_refresh": customers_sql.BUILD_CUSTOMER_SCORING_SQL,
        "quintile_score": customers_sql.QUINTILE_SCORE_SQL,
        "segment_summary": customers_sql.SEGMENT_SUMMARY_SQL,
        "segment_actions": customers_sql.SEGMENT_ACTIONS_SQL,
        "spend_concentration": customers_sql.SPEND_CONCENTRATION_SQL,
        "customer_behavior": customers_sql.CUSTOMER_BEHAVIOR_SQL,
        "metric_distributions": customers_sql.METRIC_DISTRIBUTIONS_SQL,
        "features_summary": customers_sql.FEATURES_SUMMARY_SQL,
        "scoring_summary": customers_sql.SCORING_SUMMARY_SQL,
        "check_scoring_output": customers_sql.CHECK_SCORING_OUTPUT_SQL,
        "check_rfm_input": customers_sql.CHECK_RFM_INPUT_SQL,
        "check_score_range": customers_sql.CHECK_SCORE_RANGE_SQL,
        "check_required_columns": customers_sql.CHECK_REQUIRED_COLUMNS_SQL,
        "crm_deals": crm_sql.CRM_DEALS_SQL,
        "crm_accounts": crm_sql.CRM_ACCOUNTS_SQL,
        "crm_products": crm_sql.CRM_PRODUCTS_SQL,
        "crm_sales_teams": crm_sql.CRM_SALES_TEAMS_SQL,
        "build_crm_tables": crm_sql.BUILD_CRM_TABLES_SQL,
        "crm_build_summary": crm_sql.CRM_BUILD_SUMMARY_SQL,
        "unmatched_keys": crm_sql.UNMATCHED_KEYS_SQL,
        "check_foreign_keys": crm_sql.CHECK_FOREIGN_KEYS_SQL,
        "crm_key_coverage": crm_sql.CRM_KEY_COVERAGE_SQL,
        "check_deal_stage": crm_sql.CHECK_DEAL_STAGE_SQL,
        "check_primary_key": crm_sql.CHECK_PRIMARY_KEY_SQL,
        "check_exact_columns": crm_sql.CHECK_EXACT_COLUMNS_SQL,
        "crm_table_profile": crm_sql.CRM_TABLE_PROFILE_SQL,
        "crm_duplicate_ids": crm_sql.CRM_DUPLICATE_IDS_SQL,
        "crm_stage_counts": crm_sql.CRM_STAGE_COUNTS_SQL,
        "crm_win_rate": crm_sql.CRM_WIN_RATE_SQL,
        "crm_date_coverage": crm_sql.CRM_DATE_COVERAGE_SQL,
        "crm_value_by_stage": crm_sql.CRM_VALUE_BY_STAGE_SQL,
        "crm_missing_by_stage": crm_sql.CRM_MISSING_BY_STAGE_SQL,
        "crm_quarter_outcomes": crm_sql.CRM_QUARTER_OUTCOMES_SQL,
        "rolling_active_customers": retail_sql.ROLLING_ACTIVE_CUSTOMERS_SQL,
        "deal_closing_curve": crm_sql.DEAL_CLOSING_CURVE_SQL,
        "weekly_net_sales": retail_sql.WEEKLY_NET_SALES_SQL,
        "return_matches": retail_sql.RETURN_MATCHES_SQL,
        "cross_sell_pairs": retail_sql.CROSS_SELL_PAIRS_SQL,
        "account_group_sales": crm_sql.ACCOUNT_GROUP_SALES_SQL,
        "agent_win_rates": crm_sql.AGENT_WIN_RATES_SQL,
        "product_return_rates": customers_sql.PRODUCT_RETURN_RATES_SQL,
        "cohort_retention": customers_sql.COHORT_RETENTION_SQL,
    }
