"""Each job with reference SQL returns the same rows as DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from tablesmith.plans import calendar, campaigns, complaints, customers, marketing, marketing_schema, profiles, sales, sketches, visits

CASES = {
    "marketing_full": (marketing.marketing_full, marketing_schema.WIDE_TABLE_SQL),
    "complain_table": (marketing.complain_table, marketing_schema.table_sql("Complain")),
    "survey_approach_table": (marketing.survey_approach_table, marketing_schema.table_sql("Survey_Approach")),
    "split_export": (marketing.split_export, marketing_schema.MANIFEST_SQL),
    "reload_profile": (marketing.reload_profile, marketing_schema.RELOAD_PROFILE_SQL),
    "entity_rejoin_check": (marketing.entity_rejoin_check, marketing.ENTITY_REJOIN_CHECK_SQL),
    "written_table_previews": (marketing.written_table_previews, marketing.WRITTEN_TABLE_PREVIEWS_SQL),
    "customer_key_in_entity_tables": (marketing.customer_key_in_entity_tables, marketing.CUSTOMER_KEY_IN_ENTITY_TABLES_SQL),
    "dedupe_marketing_raw": (customers.dedupe_marketing_raw, customers.DEDUPE_MARKETING_RAW_SQL),
    "validate_marketing_raw": (customers.validate_marketing_raw, customers.VALIDATE_MARKETING_RAW_SQL),
    "conflicting_customer_records": (customers.conflicting_customer_records, customers.CONFLICTING_CUSTOMER_RECORDS_SQL),
    "normalize_country_codes": (customers.normalize_country_codes, customers.NORMALIZE_COUNTRY_CODES_SQL),
    "customer_surrogate_keys": (customers.customer_surrogate_keys, customers.CUSTOMER_SURROGATE_KEYS_SQL),
    "age_band_distribution": (customers.age_band_distribution, customers.AGE_BAND_DISTRIBUTION_SQL),
    "campaign_acceptance_overlap": (customers.campaign_acceptance_overlap, customers.CAMPAIGN_ACCEPTANCE_OVERLAP_SQL),
    "response_by_segment": (customers.response_by_segment, customers.RESPONSE_BY_SEGMENT_SQL),
    "campaign_acceptance_rates": (customers.campaign_acceptance_rates, customers.CAMPAIGN_ACCEPTANCE_RATES_SQL),
    "stratified_customer_sample": (customers.stratified_customer_sample, customers.STRATIFIED_CUSTOMER_SAMPLE_SQL),
    "referential_orphans": (customers.referential_orphans, customers.REFERENTIAL_ORPHANS_SQL),
    "table_quality_profile": (customers.table_quality_profile, customers.TABLE_QUALITY_PROFILE_SQL),
    "customer_360": (customers.customer_360, customers.CUSTOMER_360_SQL),
    "customer_dimension": (customers.customer_dimension, customers.CUSTOMER_DIMENSION_SQL),
    "preview_rows": (sales.preview_rows, sales.PREVIEW_ROWS_SQL),
    "customer_purchase_summary": (sales.customer_purchase_summary, sales.CUSTOMER_PURCHASE_SUMMARY_SQL),
    "daily_sales_by_category": (sales.daily_sales_by_category, sales.DAILY_SALES_BY_CATEGORY_SQL),
    "monthly_revenue_by_country": (sales.monthly_revenue_by_country, sales.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "top_customers_by_spend": (sales.top_customers_by_spend, sales.TOP_CUSTOMERS_BY_SPEND_SQL),
    "spend_rank_within_country": (sales.spend_rank_within_country, sales.SPEND_RANK_WITHIN_COUNTRY_SQL),
    "rfm_segments": (sales.rfm_segments, sales.RFM_SEGMENTS_SQL),
    "cohort_retention": (sales.cohort_retention, sales.COHORT_RETENTION_SQL),
    "purchase_gap_stats": (sales.purchase_gap_stats, sales.PURCHASE_GAP_STATS_SQL),
    "returns_rate_by_category": (sales.returns_rate_by_category, sales.RETURNS_RATE_BY_CATEGORY_SQL),
    "deal_share_by_channel": (sales.deal_share_by_channel, sales.DEAL_SHARE_BY_CHANNEL_SQL),
    "late_arrival_report": (sales.late_arrival_report, sales.LATE_ARRIVAL_REPORT_SQL),
    "purchase_fact_load": (sales.purchase_fact_load, sales.PURCHASE_FACT_LOAD_SQL),
    "hourly_activity_profile": (sales.hourly_activity_profile, sales.HOURLY_ACTIVITY_PROFILE_SQL),
    "utm_parameter_extraction": (visits.utm_parameter_extraction, visits.UTM_PARAMETER_EXTRACTION_SQL),
    "monthly_web_visits": (visits.monthly_web_visits, visits.MONTHLY_WEB_VISITS_SQL),
    "anonymous_visit_share": (visits.anonymous_visit_share, visits.ANONYMOUS_VISIT_SHARE_SQL),
    "sessionize_web_visits": (visits.sessionize_web_visits, visits.SESSIONIZE_WEB_VISITS_SQL),
    "campaign_contact_outcomes": (campaigns.campaign_contact_outcomes, campaigns.CAMPAIGN_CONTACT_OUTCOMES_SQL),
    "response_latency_percentiles": (campaigns.response_latency_percentiles, campaigns.RESPONSE_LATENCY_PERCENTILES_SQL),
    "campaign_conversion_funnel": (campaigns.campaign_conversion_funnel, campaigns.CAMPAIGN_CONVERSION_FUNNEL_SQL),
    "last_touch_attribution": (campaigns.last_touch_attribution, campaigns.LAST_TOUCH_ATTRIBUTION_SQL),
    "late_visit_attribution_audit": (campaigns.late_visit_attribution_audit, campaigns.LATE_VISIT_ATTRIBUTION_AUDIT_SQL),
    "campaign_spend_lift": (campaigns.campaign_spend_lift, campaigns.CAMPAIGN_SPEND_LIFT_SQL),
    "campaign_contact_fact": (campaigns.campaign_contact_fact, campaigns.CAMPAIGN_CONTACT_FACT_SQL),
    "complaint_categories": (complaints.complaint_categories, complaints.COMPLAINT_CATEGORIES_SQL),
    "complaint_resolution_times": (complaints.complaint_resolution_times, complaints.COMPLAINT_RESOLUTION_TIMES_SQL),
    "complaint_rate_by_country": (complaints.complaint_rate_by_country, complaints.COMPLAINT_RATE_BY_COUNTRY_SQL),
    "apply_profile_updates": (profiles.apply_profile_updates, profiles.APPLY_PROFILE_UPDATES_SQL),
    "date_dimension": (calendar.date_dimension, calendar.DATE_DIMENSION_SQL),
    "category_association_rules": (sketches.category_association_rules, sketches.CATEGORY_ASSOCIATION_RULES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd), sql, odd)
