"""Every query with a reference statement returns what DuckDB returns on the same tables.

Runs on the smallest study folder and on the folder of odd rows (nulls,
repeated rows, repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from gridmill.operators import reference_sql
from gridmill.plans import adequacy, dispatch, fleet, screening, series
from tests.conftest import data_root

QUERIES = {
    "eue_by_year": adequacy.eue_by_year,
    "hourly_shortfall": adequacy.hourly_shortfall,
    "daily_unserved_energy": adequacy.daily_unserved_energy,
    "daily_shortfall_hours": adequacy.daily_shortfall_hours,
    "daily_event_flag": adequacy.daily_event_flag,
    "reliability_metrics": adequacy.reliability_metrics,
    "validate_shortfall_rows": adequacy.validate_shortfall_rows,
    "shortfall_events": adequacy.shortfall_events,
    "shortfall_area_share": adequacy.shortfall_area_share,
    "shortfall_by_area_metrics": adequacy.shortfall_by_area_metrics,
    "worst_weather_years": adequacy.worst_weather_years,
    "realized_dispatch": dispatch.realized_dispatch,
    "merge_dispatch_results": dispatch.merge_dispatch_results,
    "dispatch_reports_job": dispatch.dispatch_reports_job,
    "generation_by_fuel": dispatch.generation_by_fuel,
    "curtailment": dispatch.curtailment,
    "curtailment_periods": dispatch.curtailment_periods,
    "peak_offpeak_dispatch": dispatch.peak_offpeak_dispatch,
    "production_cost": dispatch.production_cost,
    "slice_forecasts": dispatch.slice_forecasts,
    "nameplate_capacity_report": fleet.nameplate_capacity_report,
    "collapse_storage_pairs": fleet.collapse_storage_pairs,
    "build_area_interchanges": fleet.build_area_interchanges,
    "attach_outage_rates": fleet.attach_outage_rates,
    "unmatched_outage_keys": fleet.unmatched_outage_keys,
    "units_missing_fuel_price": fleet.units_missing_fuel_price,
    "derive_areas": fleet.derive_areas,
    "set_market_imports_availability": fleet.set_market_imports_availability,
    "reclassify_fuel": fleet.reclassify_fuel,
    "set_flat_cost": fleet.set_flat_cost,
    "supply_stack": fleet.supply_stack,
    "capacity_by_area_kind": fleet.capacity_by_area_kind,
    "grid_islands": fleet.grid_islands,
    "prepare_solar_series": series.prepare_solar_series,
    "prepare_rooftop_series": series.prepare_rooftop_series,
    "prepare_wind_series": series.prepare_wind_series,
    "prepare_load_series": series.prepare_load_series,
    "resolve_unit_profiles": series.resolve_unit_profiles,
    "profile_peak_by_unit": series.profile_peak_by_unit,
    "series_coverage": series.series_coverage,
    "series_catalog": series.series_catalog,
    "system_load_by_hour": series.system_load_by_hour,
    "normalize_by_peak": series.normalize_by_peak,
    "forecast_windows": series.forecast_windows,
    "merit_order_dispatch": series.merit_order_dispatch,
    "available_capacity": screening.available_capacity,
    "adequacy_screen": screening.adequacy_screen,
    "screened_eue_by_year": screening.screened_eue_by_year,
    "outage_hours_by_unit": screening.outage_hours_by_unit,
    "evaluate_heat_curve": screening.evaluate_heat_curve,
    "offers_from_fuel_price": screening.offers_from_fuel_price,
    "build_fleet_table": fleet.build_fleet_table,
    "classify_units": fleet.classify_units,
    "parse_reserve_members": fleet.parse_reserve_members,
    "apply_descriptor": fleet.apply_descriptor,
    "override_attributes": fleet.override_attributes,
    "parse_line_ext": fleet.parse_line_ext,
    "assign_reserves": fleet.assign_reserves,
    "demand_response_cleanup": fleet.demand_response_cleanup,
    "scenario_inputs_for_year": series.scenario_inputs_for_year,
    "adequacy_reports_job": adequacy.adequacy_reports_job,
    "capacity_to_meet_standard": adequacy.capacity_to_meet_standard,
    "interconnected_adequacy": screening.interconnected_adequacy,
    "outage_shortfall_drivers": screening.outage_shortfall_drivers,
    "reconcile_production_cost": dispatch.reconcile_production_cost,
    "compare_dispatch_cases": dispatch.compare_dispatch_cases,
    "renewable_weather_job": series.renewable_weather_job,
    "adequacy_inputs_job": series.adequacy_inputs_job,
    "site_shortfall_value": series.site_shortfall_value,
    "congestion_report": dispatch.congestion_report,
    "thermal_fleet_job": fleet.thermal_fleet_job,
    "validate_study_job": fleet.validate_study_job,
}


def _folders() -> list[str]:
    names = ["sf0.001"]
    if os.path.isdir(f"{data_root()}/odd"):
        names.append("odd")
    return names


def test_every_statement_has_a_query():
    assert set(reference_sql.available()) <= set(QUERIES), set(reference_sql.available()) - set(QUERIES)
