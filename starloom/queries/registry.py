"""Name -> job function map, used by the command-line runner."""

from __future__ import annotations

from starloom.queries import cleansing, landing, loads, quality, reports, star, streams

JOBS = {
    "trim_text": cleansing.trim_text,
    "decode_codes": cleansing.decode_codes,
    "standardize_country": cleansing.standardize_country,
    "split_composite_key": cleansing.split_composite_key,
    "fill_missing": cleansing.fill_missing,
    "parse_int_dates": cleansing.parse_int_dates,
    "repair_amount": cleansing.repair_amount,
    "repair_price": cleansing.repair_price,
    "strip_key_prefix": cleansing.strip_key_prefix,
    "strip_key_separators": cleansing.strip_key_separators,
    "null_future_dates": cleansing.null_future_dates,
    "source_precedence": cleansing.source_precedence,
    "dedupe_latest": cleansing.dedupe_latest,
    "validity_ranges": cleansing.validity_ranges,
    "current_versions": cleansing.current_versions,
    "audit_stamp": cleansing.audit_stamp,
    "surrogate_keys": cleansing.surrogate_keys,
    "silver_customers": star.silver_customers,
    "silver_products": star.silver_products,
    "silver_sales": star.silver_sales,
    "silver_demographics": star.silver_demographics,
    "silver_locations": star.silver_locations,
    "silver_categories": star.silver_categories,
    "dim_customers": star.dim_customers,
    "dim_product": star.dim_product,
    "fact_sales": star.fact_sales,
    "enrich_customers": star.enrich_customers,
    "enrich_products": star.enrich_products,
    "lookup_surrogate_keys": star.lookup_surrogate_keys,
    "dq_duplicate_keys": quality.dq_duplicate_keys,
    "dq_inspect_key": quality.dq_inspect_key,
    "dq_untrimmed": quality.dq_untrimmed,
    "dq_null_or_negative": quality.dq_null_or_negative,
    "dq_value_domain": quality.dq_value_domain,
    "dq_inverted_ranges": quality.dq_inverted_ranges,
    "dq_validity_preview": quality.dq_validity_preview,
    "dq_invalid_int_dates": quality.dq_invalid_int_dates,
    "dq_date_order": quality.dq_date_order,
    "dq_measures": quality.dq_measures,
    "dq_join_fanout": quality.dq_join_fanout,
    "dq_current_unique": quality.dq_current_unique,
    "dq_unresolved_keys": quality.dq_unresolved_keys,
    "dq_missing_category": quality.dq_missing_category,
    "dq_overlapping_ranges": quality.dq_overlapping_ranges,
    "dq_row_count_reconcile": quality.dq_row_count_reconcile,
    "dq_null_profile": quality.dq_null_profile,
    "dq_repeated_lines": quality.dq_repeated_lines,
    "quality_report": quality.quality_report,
    "sales_by_category_month": reports.sales_by_category_month,
    "sales_by_country_year": reports.sales_by_country_year,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "customer_order_summary": reports.customer_order_summary,
    "sales_asof_product_version": reports.sales_asof_product_version,
    "shipping_lead_time": reports.shipping_lead_time,
    "approx_column_profile": reports.approx_column_profile,
    "approx_distinct_customers_by_month": reports.approx_distinct_customers_by_month,
    "approx_amount_quantiles": reports.approx_amount_quantiles,
    "approx_top_products": reports.approx_top_products,
    "csv_ingest": landing.csv_ingest,
    "csv_rejects": landing.csv_rejects,
    "landing_file_inventory": landing.landing_file_inventory,
    "bronze_load": loads.bronze_load,
    "silver_load": loads.silver_load,
    "gold_publish": loads.gold_publish,
    "warehouse_refresh": loads.warehouse_refresh,
    "load_audit": loads.load_audit,
    "full_refresh": loads.full_refresh,
    "refresh_restart": loads.refresh_restart,
    "silver_dry_run": loads.silver_dry_run,
    "layer_setup": loads.layer_setup,
    "order_header": reports.order_header,
    "customer_changes": reports.customer_changes,
    "customer_golden_record": reports.customer_golden_record,
    "customer_rfm_scores": reports.customer_rfm_scores,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "product_history": loads.product_history,
    "late_file_report": landing.late_file_report,
    "revenue_by_arrival_month": landing.revenue_by_arrival_month,
    "dq_stray_spaces": quality.dq_stray_spaces,
    "trace_chosen_keys": quality.trace_chosen_keys,
    "customer_upsert": streams.customer_upsert,
    "incremental_star_refresh": streams.incremental_star_refresh,
    "products_bought_together": reports.products_bought_together,
    "customer_matches": reports.customer_matches,
    "product_cost_as_known": landing.product_cost_as_known,
    "load_diff": loads.load_diff,
    "profile_any_period": landing.profile_any_period,
    "revenue_totals": reports.revenue_totals,
    "shipping_backlog": reports.shipping_backlog,
    "sales_margin_by_category_month": reports.sales_margin_by_category_month,
}
