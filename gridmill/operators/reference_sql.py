"""DuckDB statements that state what some queries return, for testing.

Each statement reads the study tables registered as views under their own
names.  Shared prefixes (``_valid_rows``: valid runs and their rows;
``_daily``: the daily spine) are concatenated in front of the body.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_PREFIXES = {
    "eue_by_year": ["_valid_rows"],
    "hourly_shortfall": ["_valid_rows"],
    "daily_unserved_energy": ["_valid_rows", "_daily"],
    "daily_shortfall_hours": ["_valid_rows", "_daily"],
    "daily_event_flag": ["_valid_rows", "_daily"],
    "reliability_metrics": ["_valid_rows", "_daily"],
    "shortfall_events": ["_valid_rows"],
    "shortfall_area_share": ["_valid_rows"],
    "shortfall_by_area_metrics": ["_valid_rows"],
    "worst_weather_years": ["_valid_rows"],
    "realized_dispatch": ["_realized"],
    "curtailment": ["_realized"],
    "curtailment_periods": ["_realized"],
    "generation_by_fuel": ["_realized"],
    "peak_offpeak_dispatch": ["_realized"],
    "dispatch_reports_job": ["_realized"],
    "production_cost": ["_realized"],
    "prepare_solar_series": ["_profiles"],
    "prepare_rooftop_series": ["_profiles"],
    "prepare_wind_series": ["_profiles"],
    "prepare_load_series": ["_profiles"],
    "resolve_unit_profiles": ["_profiles"],
    "profile_peak_by_unit": ["_profiles"],
    "series_coverage": ["_profiles"],
    "series_catalog": ["_profiles"],
    "system_load_by_hour": ["_profiles"],
    "forecast_windows": ["_profiles"],
    "merit_order_dispatch": ["_profiles"],
    "available_capacity": ["_outages"],
    "adequacy_screen": ["_outages"],
    "screened_eue_by_year": ["_outages"],
    "outage_hours_by_unit": ["_outages"],
    "scenario_inputs_for_year": ["_profiles"],
    "capacity_to_meet_standard": ["_valid_rows"],
    "outage_shortfall_drivers": ["_valid_rows"],
    "interconnected_adequacy": ["_outages"],
    "reconcile_production_cost": ["_realized"],
    "compare_dispatch_cases": ["_realized"],
    "renewable_weather_job": ["_profiles", "_weather"],
    "adequacy_inputs_job": ["_profiles", "_weather"],
    "site_shortfall_value": ["_profiles", "_weather"],
    "congestion_report": ["_realized"],
    "validate_study_job": ["_realized"],
}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    parts = [*_PREFIXES.get(name, []), name]
    return "\n".join((SQL_DIR / f"{p}.sql").read_text() for p in parts)
