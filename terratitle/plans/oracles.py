"""The plain-SQL statement of every query that has one, by query name.

Each statement lives beside its query's code; this module only collects them.
"""

from __future__ import annotations

from terratitle.operators import budget as bd
from terratitle.operators import graph
from terratitle.operators import ownership as own
from terratitle.operators import parcels as pc
from terratitle.operators import references as rf
from terratitle.operators import schedule as sc
from terratitle.operators import titles as tt
from terratitle.operators import units as un
from terratitle.plans import budget as bp
from terratitle.plans import reviews as rv
from terratitle.policies import AS_OF, MEDIUM_LOW, SCENARIOS, SINCE, TIL, WBCO
from terratitle.sources import ingest
from terratitle.streaming import jobs as streams
from terratitle.operators import wells as wl
from terratitle.operators import workforce as wf

ORACLE_SQL: dict[str, str] = {
    "base_parcel_id": pc.BASE_PARCEL_ID_SQL,
    "parcel_geography": pc.PARCEL_GEOGRAPHY_SQL,
    "split_parcel_rollup": pc.SPLIT_PARCEL_ROLLUP_SQL,
    "duplicate_parcel_links": pc.DUPLICATE_PARCEL_LINKS_SQL,
    "leased_parcels": pc.LEASED_PARCELS_SQL,
    "best_workflow_status": pc.BEST_WORKFLOW_STATUS_SQL,
    "normalize_place_names": pc.NORMALIZE_PLACE_NAMES_SQL,
    "repair_order_parcel_ids": pc.REPAIR_ORDER_PARCEL_IDS_SQL,
    "eligible_well_units": wl.eligible_well_units_sql(),
    "wellbore_stage": wl.STAGE_SQL,
    "unit_parcel_footprint": wl.footprint_sql(),
    "out_of_unit_parcels": wl.out_of_unit_sql(),
    "well_parcel_exposure": wl.exposure_sql(wl._policy_sql()[2]),
    "parcel_exposure_tier": wl.tier_sql(),
    "earliest_development": wl.earliest_sql(),
    "open_clearance_wells": wl.OPEN_CLEARANCE_WELLS_SQL,
    "review_deadlines": wl.review_deadlines_sql(),
    "workdays_in_year": wl.workdays_in_year_sql(),
    "well_milestone_dates": sc.WELL_MILESTONE_DATES_SQL,
    "schedule_history": sc.SCHEDULE_HISTORY_SQL,
    "schedule_slip": sc.SCHEDULE_SLIP_SQL,
    "dev_run_start_dates": sc.DEV_RUN_START_DATES_SQL,
    "well_dev_run_by_name": sc.WELL_DEV_RUN_BY_NAME_SQL,
    "unscheduled_exposed_wells": sc.unscheduled_exposed_wells_sql(),
    "dev_run_exposure_summary": sc.dev_run_exposure_summary_sql(),
    "parcel_well_rollup": sc.parcel_well_rollup_sql(),
    "fee_in_unit": un.FEE_IN_UNIT_SQL,
    "unit_fee_share": un.UNIT_FEE_SHARE_SQL,
    "small_lot_units": un.SMALL_LOT_UNITS_SQL,
    "parcels_in_multiple_units": un.PARCELS_IN_MULTIPLE_UNITS_SQL,
    "unit_acreage_share": un.unit_acreage_share_sql(),
    "best_title_order": tt.best_title_order_sql(),
    "latest_title_order": tt.latest_title_order_sql(),
    "order_cost_stage": tt.order_cost_stage_sql(AS_OF),
    "overdue_title_orders": tt.overdue_title_orders_sql(AS_OF),
    "vendor_turnaround": tt.VENDOR_TURNAROUND_SQL,
    "vendor_overdue_summary": tt.vendor_overdue_summary_sql(AS_OF),
    "parcel_order_history": tt.parcel_order_history_sql(),
    "historic_title_cost": tt.historic_title_cost_sql(),
    "title_spend_by_month": tt.title_spend_by_month_sql(AS_OF),
    "rate_card": bd.RATE_CARD_SQL,
    "title_needed_by_scenario": bd.title_needed_sql(SCENARIOS),
    "order_action": bd.order_action_sql(SCENARIOS),
    "cost_buckets": bd.cost_buckets_sql(SCENARIOS, AS_OF),
    "title_budget": bp.title_budget_sql(AS_OF),
    "title_budget_medium_low": bp.title_budget_sql(AS_OF, (MEDIUM_LOW,)),
    "til_review": rv.review_report_sql(TIL, AS_OF),
    "wbco_review": rv.review_report_sql(WBCO, AS_OF),
    "combined_review_rebuild": rv.combined_review_sql(AS_OF),
    "analyst_capacity_plan": rv.analyst_capacity_plan_sql(AS_OF),
    "review_backlog_forecast": rv.review_backlog_forecast_sql(AS_OF),
    "review_workload_by_month": rv.review_workload_by_month_sql(AS_OF),
    "title_order_queue": bp.title_order_queue_sql(AS_OF),
    "budget_changes_since": bp.budget_changes_sql(SINCE, AS_OF),
    "draft_schedule_impact": bp.draft_schedule_impact_sql(AS_OF),
    "dev_run_readiness": bp.dev_run_readiness_sql(AS_OF),
    "budget_by_year": bp.budget_by_year_sql(AS_OF),
    "budget_by_dev_run": bp.budget_by_dev_run_sql(AS_OF),
    "parcel_rates": bd.parcel_rates_sql(),
    "heirship_cost": bd.heirship_cost_sql(),
    "default_spend_date": bd.default_spend_date_sql(AS_OF),
    "county_title_coverage": bd.county_title_coverage_sql(SCENARIOS),
    "exposed_parcels_without_orders": bd.exposed_parcels_without_orders_sql(),
    "tract_factor": own.TRACT_FACTOR_SQL,
    "ownership_by_parcel": own.OWNERSHIP_BY_PARCEL_SQL,
    "ownership_density": own.ownership_density_sql(),
    "donor_county_imputation": own.donor_county_imputation_sql(),
    "unit_ownership_deck": own.UNIT_OWNERSHIP_SQL,
    "owner_name_variants": own.OWNER_NAME_VARIANTS_SQL,
    "owner_concentration_top10": own.OWNER_CONCENTRATION_TOP10_SQL,
    "busiest_tracts": own.BUSIEST_TRACTS_SQL,
    "suspense_rights_by_tract": own.SUSPENSE_RIGHTS_BY_TRACT_SQL,
    "rights_monthly_by_type": own.RIGHTS_MONTHLY_BY_TYPE_SQL,
    "first_incomplete_tract": own.FIRST_INCOMPLETE_TRACT_SQL,
    "analyst_daily_rate": wf.ANALYST_DAILY_RATE_SQL,
    "team_throughput": wf.TEAM_THROUGHPUT_SQL,
    "county_review_workdays": wf.county_review_workdays_sql(),
    "team_assignment": wf.TEAM_ASSIGNMENT_SQL,
    "analyst_productivity": wf.ANALYST_PRODUCTIVITY_SQL,
    "rights_daily_stream": streams.RIGHTS_DAILY_STREAM_SQL,
    "title_orders_weekly_stream": streams.title_orders_weekly_sql(),
    "schedule_change_stream": streams.SCHEDULE_CHANGE_STREAM_SQL,
    "milestone_upsert": streams.MILESTONE_UPSERT_SQL,
    "reporting_chain": graph.REPORTING_CHAIN_SQL,
    "unit_clusters": graph.UNIT_CLUSTERS_SQL,
    "dangling_reference_audit": rf.DANGLING_REFERENCES_SQL,
    "ingest_land_tables": ingest.INGEST_COUNTS_SQL,
    "quarantine_bad_parcel_links": ingest.QUARANTINE_COUNTS_SQL,
}
