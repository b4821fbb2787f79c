"""Tests that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from kinmart.plans import (
    audits,
    audits_sql,
    brands,
    brands_sql,
    cleansing,
    cleansing_sql,
    corrections,
    corrections_sql,
    extracts,
    extracts_sql,
    identity,
    identity_sql,
    incremental,
    incremental_sql,
    lineage,
    lineage_sql,
    marketing,
    marketing_sql,
    mart,
    mart_sql,
    reconciliation,
    reconciliation_sql,
    repairs,
    repairs_sql,
    steps,
    steps_sql,
    wifi,
    wifi_sql,
)
from kinmart.streaming import customers as customer_streams
from kinmart.streaming import receipts as receipt_streams
from kinmart.streaming import results_sql
from kinmart.streaming import wifi as wifi_streams
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    run_jobs_concurrently,
    session_settings,
)

SQL_BY_JOB = {
    mart.mart_refresh: mart_sql.TABLE_SIZES,
    mart.assign_user_ids: mart_sql.UPDATED_REGISTRY,
    mart.mart_customers: mart_sql.CUSTOMER_DIMENSION,
    mart.mart_transactions: mart_sql.TRANSACTION_FACT,
    mart.mart_interests: mart_sql.INTEREST_TABLE,
    mart.mart_signups: mart_sql.SIGNUP_FACT,
    mart.mart_wifi_sessions: mart_sql.WIFI_SESSION_FACT,
    mart.mart_wifi_behavior: mart_sql.WIFI_BEHAVIOR_TABLE,
    mart.mart_user_ids: mart_sql.UPSERTED_CROSSWALK,
    mart.mart_first_load: mart_sql.FIRST_LOAD_ROWS_PER_USER,
    mart.mart_next_refresh: mart_sql.DIMENSION_CHANGES,
    incremental.incremental_customers: incremental_sql.CHANGED_DIMENSION,
    corrections.erase_people: corrections_sql.ERASURE_COUNTS,
    corrections.apply_user_merges: corrections_sql.MERGED_USERS,
    corrections.split_placeholder_users: corrections_sql.SPLIT_USERS,
    lineage.customer_lineage: lineage_sql.VALUE_ORIGINS,
    reconciliation.reconcile_transactions: reconciliation_sql.RECEIPT_OUTCOMES,
    extracts.export_recent_records: extracts_sql.NUMBERED_RECENT_RECORDS,
    cleansing.fill_tax_id: cleansing_sql.FILLED_TAX_IDS,
    cleansing.fill_attributes: cleansing_sql.FILLED_ATTRIBUTES,
    cleansing.resolve_gender: cleansing_sql.RESOLVED_GENDERS,
    cleansing.repair_emails: cleansing_sql.REPAIRED_EMAILS,
    cleansing.normalize_phones: cleansing_sql.STANDARD_PHONES,
    cleansing.age_bands: cleansing_sql.AGE_BANDS,
    cleansing.first_signup: cleansing_sql.FIRST_SIGNUPS,
    brands.clean_brand_names: brands_sql.CLEANED_BRAND_NAMES,
    audits.validate_staging: audits_sql.COLUMN_PROFILES,
    audits.customer_record_funnel: audits_sql.RECORD_FUNNEL,
    audits.fill_yield_by_source: audits_sql.FILL_YIELD,
    audits.conflicting_tax_ids: audits_sql.CONFLICTING_TAX_IDS,
    audits.shared_contact_values: audits_sql.SHARED_CONTACT_VALUES,
    audits.unresolved_activity: audits_sql.ACTIVITY_BY_STATUS,
    audits.users_missing_from_dimension: audits_sql.USERS_MISSING_FROM_DIMENSION,
    audits.contract_coverage: audits_sql.LEASE_COVERAGE,
    audits.transaction_conflicts: audits_sql.REPEATED_RECEIPTS,
    audits.tax_id_quality: audits_sql.TAX_ID_VERDICTS,
    repairs.suggest_email_rules: repairs_sql.SUGGESTED_HOSTS,
    repairs.extend_first_names: repairs_sql.EXTENDED_FIRST_NAMES,
    repairs.recover_mangled_ids: repairs_sql.RECOVERED_IDS,
    repairs.recover_lease_numbers: repairs_sql.RECOVERED_LEASES,
    identity.households: identity_sql.HOUSEHOLDS,
    identity.split_identities: identity_sql.SPLIT_IDENTITIES,
    identity.registry_drift: identity_sql.REGISTRY_DRIFT,
    identity.source_overlap: identity_sql.SOURCE_OVERLAP,
    identity.identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    identity.merge_split_users: identity_sql.USER_MERGE_MAP,
    identity.replay_id_assignment: identity_sql.REPLAYED_REGISTRY,
    identity.golden_record: identity_sql.GOLDEN_RECORDS,
    identity.contact_history: identity_sql.CONTACT_HISTORY,
    marketing.customer_360: marketing_sql.CUSTOMER_OVERVIEW,
    marketing.spend_by_segment: marketing_sql.SPEND_BY_SEGMENT,
    marketing.chain_monthly_sales: marketing_sql.CHAIN_MONTHLY_SALES,
    marketing.campaign_results: marketing_sql.CAMPAIGN_RESULTS,
    marketing.rfm_scores: marketing_sql.RFM_SCORES,
    marketing.signup_cohorts: marketing_sql.SIGNUP_COHORTS,
    marketing.interest_to_purchase: marketing_sql.INTEREST_AND_PURCHASE,
    marketing.chain_affinity: marketing_sql.CHAIN_AFFINITY,
    wifi.wifi_behavior_per_user: wifi_sql.COUNTERS_PER_USER,
    wifi.wifi_behavior_from_sessions: wifi_sql.BEHAVIOR_FROM_SESSIONS,
    wifi.wifi_purchase_conversion: wifi_sql.PURCHASE_CONVERSION,
    wifi.wifi_peak_occupancy: wifi_sql.PEAK_OCCUPANCY,
    customer_streams.stream_latest_customers: results_sql.LATEST_CUSTOMER_RECORDS,
    customer_streams.stream_waiting_signups: results_sql.SIGNUPS_BY_STATUS,
    receipt_streams.stream_transactions: results_sql.MAINTAINED_TRANSACTIONS,
    wifi_streams.stream_wifi_traffic: results_sql.HOURLY_TRAFFIC,
    wifi_streams.stream_wifi_visits: results_sql.SESSIONIZED_VISITS,
    steps.staged_rows: steps_sql.CUSTOMER_RECORDS,
    steps.recent_receipts: steps_sql.RECENT_RECEIPTS,
    steps.adopt_registry: steps_sql.REGISTRY_ENTRIES,
    steps.snapshot_staging: steps_sql.CUSTOMER_RECORDS,
    steps.sync_crosswalk: steps_sql.SYNCED_CROSSWALK,
    steps.identifiable_records: steps_sql.IDENTIFIABLE_RECORDS,
    steps.recent_records: steps_sql.RECENT_RECORDS,
    steps.rekeyed_receipts: steps_sql.REKEYED_RECEIPTS,
    steps.unregistered_records: steps_sql.UNREGISTERED_RECORDS,
    steps.receipts_with_leases: steps_sql.RECEIPTS_WITH_LEASES,
    steps.guessed_genders: steps_sql.INFERRED_GENDERS,
    steps.forced_genders: steps_sql.OVERRIDDEN_GENDERS,
    steps.stated_genders: steps_sql.STATED_GENDERS,
    steps.latest_per_user: steps_sql.LATEST_PER_USER,
    steps.first_receipt_versions: steps_sql.FIRST_RECEIPT_VERSIONS,
    steps.distinct_rows: steps_sql.DISTINCT_RECORDS,
    steps.fill_backward: steps_sql.BACKFILLED_RECORDS,
    steps.fill_forward: steps_sql.FORWARD_FILLED_RECORDS,
    steps.records_by_recency: steps_sql.RECORDS_BY_RECENCY,
    steps.own_candidate_ids: steps_sql.PER_RECORD_CANDIDATE_IDS,
    steps.receipt_amount_bands: steps_sql.RECEIPT_AMOUNT_BANDS,
    steps.amount_band_counts: steps_sql.AMOUNT_BAND_COUNTS,
}
# Jobs that need more rows than the smallest dataset has to exercise their thresholds and rare cases.
JOBS_NEEDING_MORE_ROWS = [
    mart.mart_customers,
    mart.mart_transactions,
    corrections.split_placeholder_users,
    lineage.customer_lineage,
    audits.shared_contact_values,
    repairs.suggest_email_rules,
    repairs.extend_first_names,
    repairs.recover_mangled_ids,
    identity.households,
    identity.identity_clusters,
    identity.contact_history,
    marketing.chain_affinity,
    marketing.chain_monthly_sales,
    marketing.rfm_scores,
    wifi.wifi_purchase_conversion,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def get_selected_jobs(request):
    """Return the job parameter of each selected test that uses the requesting fixture."""
    return [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]


@pytest.fixture(scope="module")
def on_messy(spark, messy, request):
    # This time zone has DST gaps on some dates in the data. They must not shift any timestamps.
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "America/Sao_Paulo"}
    ):
        return run_jobs_concurrently(spark, messy, get_selected_jobs(request))


@pytest.fixture(scope="module")
def on_edges(spark, edges, request):
    return run_jobs_concurrently(spark, edges, get_selected_jobs(request))


@pytest.fixture(scope="module")
def on_medium(spark, medium, request):
    return run_jobs_concurrently(spark, medium, get_selected_jobs(request))


@pytest.fixture(scope="module")
def on_empty(spark, empty, request):
    return run_jobs_concurrently(spark, empty, get_selected_jobs(request))


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_messy_tables_with_hot_keys(on_messy, messy, job):
    result = on_messy[job].result()
    assert_matches_sql(result, messy, SQL_BY_JOB[job])
    assert not any(
        node in result.plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_ties_and_boundaries(on_edges, edges, job):
    assert_matches_sql(on_edges[job].result(), edges, SQL_BY_JOB[job])


@parametrize_jobs(JOBS_NEEDING_MORE_ROWS)
def test_matches_sql_on_medium_tables(on_medium, medium, job):
    assert_matches_sql(on_medium[job].result(), medium, SQL_BY_JOB[job])


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_empty_tables(on_empty, empty, job):
    assert_matches_sql(on_empty[job].result(), empty, SQL_BY_JOB[job])
