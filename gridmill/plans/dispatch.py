"""Production-cost study jobs over ``dispatch_results``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.operators import case_inputs, costs, dispatch, edits, fleet, margins, network
from gridmill.operators.series import load_values
from gridmill.session import new_run_dir
from gridmill.sources.series_files import read_manifest, read_series_manifest
from gridmill.sources.sinks import write_by_key, write_parquet, write_wide_csv
from gridmill.sources.tables import read_table
from gridmill.sources.upsert import KeyedUpsertTable


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dispatch_results")


def realized_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Realised first day of every optimisation window, for every quantity."""
    return dispatch.realized(_results(spark, folder))


def generation_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly realised generation per fuel category, with BTM and curtailment."""
    return dispatch.generation_by_fuel(_results(spark, folder), read_table(spark, folder, "gen_units"))


def curtailment(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly curtailment of dispatchable renewables."""
    return dispatch.curtailment(_results(spark, folder))


def curtailment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous curtailment periods with duration and energy."""
    return dispatch.curtailment_periods(_results(spark, folder))


def peak_offpeak_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Realised energy per unit in peak (06-21 h) and off-peak hours."""
    return dispatch.peak_offpeak(_results(spark, folder))


def production_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of the realised thermal dispatch of each case."""
    return costs.production_cost(_results(spark, folder), read_table(spark, folder, "gen_units"))


def reconcile_production_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The simulator's cost of each thermal unit against one recomputed from its heat curve."""
    return costs.reconcile_production_cost(_results(spark, folder), read_table(spark, folder, "gen_units"),
                                           read_table(spark, folder, "heat_rate_coefficients"))


def compare_dispatch_cases(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Energy and cost of each kind of unit per case, and how they differ from the case's base case.

    The results are read once, into hourly sums by kind that both sides of the comparison use.
    """
    out_dir = out_dir or new_run_dir(spark, "case_comparison")
    write_parquet(dispatch.hourly_by_kind(_results(spark, folder)), f"{out_dir}/hourly_by_kind")
    return dispatch.compare_cases(spark.read.parquet(f"{out_dir}/hourly_by_kind"), read_table(spark, folder, "dispatch_cases"))


def slice_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Seven consecutive forecast windows from 1 March of every dispatch series."""
    return dispatch.slice_forecasts(_results(spark, folder))


def dispatch_reports_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one wide CSV per (case, stage, quantity, kind) of realised results; return their totals."""
    real = dispatch.realized(_results(spark, folder))
    out_dir = out_dir or new_run_dir(spark, "dispatch_reports")
    real.write.parquet(f"{out_dir}/realized")
    real = spark.read.parquet(f"{out_dir}/realized")
    write_wide_csv(real, f"{out_dir}/wide", {"DateTime": "ts"}, "name", "value", ["case_id", "stage", "quantity", "kind"])
    return dispatch.report_totals(real)


def merge_dispatch_results(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert dispatch rows into the de-duplicated results table under ``root``.

    The latest arrival of each key wins, however the rows are split between
    calls, so a rerun, a repeated delivery or a restart changes nothing.
    Returns the merged table.
    """
    rows = _results(spark, folder)
    root = root or new_run_dir(spark, "dispatch_results_table")
    table = KeyedUpsertTable(spark, root, dispatch.ARRIVAL_KEY, "written_at",
                             {"case": F.col("case_id"), "month": F.date_format("initial_time", "yyyyMM")})
    table.upsert(rows)
    return table.read().select(*dispatch.ARRIVAL_KEY, "value", "written_at")


def combine_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Power and cost of all utility generators; also one wide power and one wide cost CSV per case and stage.

    A report's columns name kind and unit, as a name may stand under two kinds.
    """
    out_dir = out_dir or new_run_dir(spark, "combined_results")
    write_parquet(dispatch.combined_output(_results(spark, folder)), f"{out_dir}/long")
    stored = spark.read.parquet(f"{out_dir}/long")
    labelled = stored.withColumn("label", F.concat_ws(": ", "kind", "name"))
    for measure in ["mw", "cost"]:
        write_wide_csv(labelled, f"{out_dir}/{measure}", {"DateTime": "ts"}, "label", measure, ["case_id", "stage"])
    return stored


def _flows(spark: SparkSession, folder: str, stage: str | None = None) -> DataFrame:
    lines = network.build_interchanges(read_table(spark, folder, "grid_lines"), read_table(spark, folder, "grid_buses"))
    return dispatch.interchange_flows(dispatch.select_results(read_table(spark, folder, "storage_flow_results"), stage), lines)


def tx_flow_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hourly flow on every interchange; also one wide CSV per case and stage."""
    out_dir = out_dir or new_run_dir(spark, "interchange_flows")
    write_parquet(_flows(spark, folder), f"{out_dir}/long")
    stored = spark.read.parquet(f"{out_dir}/long")
    write_wide_csv(stored, f"{out_dir}/flows", {"DateTime": "ts"}, "name", "flow_mw", ["case_id", "stage"])
    return stored


def storage_cycling(spark: SparkSession, folder: str, stage: str = "DA") -> DataFrame:
    """Charge, discharge, cycles and stored energy of each battery per case, from its realised dispatch."""
    real = dispatch.realized(dispatch.select_results(read_table(spark, folder, "storage_flow_results"), stage))
    devices = fleet.collapse_storage_pairs(read_table(spark, folder, "storage_devices")).select(
        F.col("device_name").alias("name"), "energy_mwh", F.col("input_efficiency").alias("eff_in"),
        F.col("output_efficiency").alias("eff_out"), F.lit(edits.INITIAL_STATE_OF_CHARGE).alias("initial_soc"))
    return dispatch.storage_cycling(real, devices)


def energy_balance(spark: SparkSession, folder: str, stage: str = "DA") -> DataFrame:
    """Hourly energy balance per case and area from realised dispatch, battery and interchange results.

    Units and batteries are placed in areas through their bus.  Each case meets the load of its own weather
    year; a case without one has no load.
    """
    flow_results = read_table(spark, folder, "storage_flow_results")
    real = dispatch.realized(dispatch.select_results(_results(spark, folder).unionByName(flow_results), stage))
    buses = read_table(spark, folder, "grid_buses").select("bus_id", "area")
    placed = read_table(spark, folder, "gen_units").select("name", "bus_id").unionByName(
        read_table(spark, folder, "storage_devices").select(F.col("device_name").alias("name"), "bus_id"))
    unit_area = placed.join(buses, "bus_id", "left").groupBy("name").agg(F.min("area").alias("area"))
    load = (load_values(read_table(spark, folder, "area_load")).join(buses, "bus_id", "left")
            .groupBy("weather_year", F.coalesce("area", F.lit("UNASSIGNED")).alias("area"), "ts")
            .agg(F.sum("mw").alias("load_mw")))
    cases = read_table(spark, folder, "dispatch_cases").select("case_id", "weather_year")
    case_load = real.select("case_id", "ts").distinct().join(cases, "case_id").join(load, ["weather_year", "ts"])
    return dispatch.energy_balance(real, unit_area, case_load, dispatch.net_imports(_flows(spark, folder, stage)))


def congestion_report(spark: SparkSession, folder: str) -> DataFrame:
    """How hard each case uses its interchanges and market purchases, and for how many hours at their limit."""
    return margins.congestion(read_table(spark, folder, "storage_flow_results"), read_table(spark, folder, "grid_lines"),
                              _results(spark, folder), read_table(spark, folder, "gen_units"))


def production_inputs_job(spark: SparkSession, folder: str, manifest: str, fallback_price: str, base_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Hourly fuel prices, import limits, hydro profiles and reserve requirements of every dispatch case, which are returned.

    ``manifest`` points to the series files, and ``fallback_price`` names its price series for thermal units without
    their own.  ``out_dir`` receives the inputs by case, the thermal units that take the fallback price
    (``fallback_units``), and the manifest's pointers to components that the study lacks (``unknown_pointers``).
    """
    out_dir = out_dir or new_run_dir(spark, "production_inputs")
    units, reserves = read_table(spark, folder, "gen_units"), read_table(spark, folder, "reserve_defs")
    pointers = read_manifest(spark, manifest)
    write_parquet(case_inputs.case_scope(_results(spark, folder)), f"{out_dir}/scope")
    scope = spark.read.parquet(f"{out_dir}/scope")
    chosen = case_inputs.choose_pointers(case_inputs.needed_series(scope, reserves), pointers, fallback_price)
    inputs = case_inputs.bind_inputs(scope, chosen, read_series_manifest(spark, manifest, base_dir))
    write_by_key(inputs, f"{out_dir}/inputs", "case_id")
    write_parquet(chosen.filter(F.col("source") == case_inputs.FROM_FALLBACK).select("case_id", "component"), f"{out_dir}/fallback_units")
    write_parquet(case_inputs.unknown_pointers(pointers, units, reserves, fallback_price), f"{out_dir}/unknown_pointers")
    return spark.read.schema(inputs.schema).parquet(f"{out_dir}/inputs").select(*inputs.columns)
