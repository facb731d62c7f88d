"""Registry of the `dealflow run` jobs, which read from the input table directory."""

from dealflow.plans import (
    audits,
    backfill,
    cleanup,
    daily,
    estimates,
    exports,
    forecasts,
    history,
    identity,
    listings,
    loading,
    marts,
    quality,
    reconciliation,
    request_log,
    sales,
    segments,
    syncing,
    win_model,
)
from dealflow.streaming import crm, orders, payments

JOBS = (
    marts.deal_mart,
    marts.orders_mart,
    marts.customers_mart,
    quality.check_not_null,
    quality.check_unique,
    quality.check_accepted_values,
    quality.check_relationships,
    audits.profile_staging,
    audits.check_method_totals,
    audits.check_amount_outliers,
    audits.payment_reconciliation,
    daily.daily_sync_gate,
    exports.export_deals_csv,
    exports.deal_payload_json,
    exports.split_deal_lines,
    loading.load_deal_files_in_order,
    loading.resume_deal_load,
    loading.publish_latest_export,
    loading.publish_lines,
    syncing.publish_valid_deals,
    syncing.publish_missing_deals,
    syncing.upsert_remote_deals,
    cleanup.remove_exact_copies,
    cleanup.remove_duplicate_deals,
    listings.parse_deal_responses,
    listings.audit_listing_chains,
    listings.remote_deal_changes,
    reconciliation.deal_lookup,
    reconciliation.reconcile_remote_deals,
    reconciliation.duplicate_remote_deals,
    identity.title_collisions,
    identity.customer_identity_groups,
    identity.match_deals_to_customers,
    request_log.publish_run_report,
    request_log.publish_failure_reasons,
    request_log.created_deal_ids,
    request_log.file_load_coverage,
    request_log.publish_outages,
    request_log.publish_peak_rate,
    history.order_status_history,
    history.daily_deal_book,
    history.export_day_changes,
    backfill.backfill_daily_runs,
    sales.deal_value_rollup,
    sales.payment_method_mix,
    sales.top_customers_by_month,
    sales.customer_cohorts,
    estimates.approx_active_customers,
    estimates.approx_deal_value_quantiles,
    estimates.approx_frequent_titles,
    estimates.approx_deal_lookup,
    forecasts.forecast_daily_deals,
    forecasts.status_win_chances,
    forecasts.expected_open_value,
    win_model.predict_deal_wins,
    segments.segment_customers,
    payments.stream_payment_totals,
    payments.stream_order_payment_match,
    orders.stream_deal_upserts,
    orders.stream_order_checks,
    crm.stream_publish_errors,
    crm.stream_remote_deal_mirror,
)
