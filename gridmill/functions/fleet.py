"""Fleet attribute cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prime movers (unit_type, compared lower-case) that are not thermal units:
# utility/rooftop solar, wind, hydro and battery storage.
NON_THERMAL_PRIME_MOVERS = ["pve", "wt", "hy", "ba"]

# Fuels folded into OTHER when the fleet is typed.
FUELS_RECODED_TO_OTHER = {"HYDROGEN": "OTHER", "WASTE_HEAT": "OTHER"}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_available(col="available") -> Column:
    """Exported availability flags (`TRUE`, `True`, ` true `, null) as a boolean; null is false."""
    return F.coalesce(F.lower(F.trim(_c(col))) == F.lit("true"), F.lit(False))


def is_thermal(unit_type="unit_type") -> Column:
    return ~F.lower(_c(unit_type)).isin(NON_THERMAL_PRIME_MOVERS)


def clean_fuel(col="fuel") -> Column:
    """Trimmed upper-case fuel with the recoded fuels folded; null stays null."""
    up = F.upper(F.trim(_c(col)))
    expr = up
    for old, new in FUELS_RECODED_TO_OTHER.items():
        expr = F.when(up == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def unit_kind(unit_type="unit_type", name="name") -> Column:
    """Component kind from the prime mover (rooftop solar is non-dispatchable)."""
    pm = F.lower(_c(unit_type))
    return (F.when((pm == "pve") & _c(name).contains("Rooftop"), F.lit("RenewableNonDispatch"))
            .when(pm.isin("pve", "wt"), F.lit("RenewableDispatch"))
            .when(pm == "hy", F.lit("HydroDispatch"))
            .when(pm == "ba", F.lit("EnergyReservoirStorage"))
            .otherwise(F.lit("ThermalStandard")))


def unit_class(unit_type="unit_type") -> Column:
    pm = F.lower(_c(unit_type))
    return (F.when(pm == "pve", F.lit("solar"))
            .when(pm == "wt", F.lit("wind"))
            .when(pm == "hy", F.lit("hydro"))
            .when(pm == "ba", F.lit("storage"))
            .otherwise(F.lit("thermal")))


# Component kind by (fuel, prime mover) as the study's generator mapping lists them, in its order;
# None is a wildcard.  A rule naming both wins over one naming the prime mover only, which wins
# over one naming the fuel only.
GENERATOR_KIND_RULES = [
    ("HydroDispatch", "HYDRO", None),
    ("HydroDispatch", None, "HY"),
    ("HydroPumpedStorage", "HYDRO", "PS"),
    ("HydroPumpedStorage", None, "PS"),
    ("RenewableDispatch", "SOLAR", "PV"),
    ("RenewableDispatch", "SOLAR", "UN"),
    ("RenewableDispatch", "WIND", "WIND"),
    ("RenewableDispatch", "WIND", None),
    ("RenewableDispatch", "SOLAR", None),
    ("RenewableDispatch", None, "WT"),
    ("RenewableDispatch", None, "WS"),
    ("RenewableDispatch", None, "PV"),
    ("RenewableDispatch", None, "CP"),
    ("RenewableDispatch", None, "HA"),
    ("RenewableNonDispatch", "SOLAR", "RTPV"),
    ("RenewableNonDispatch", "SOLAR", "OT"),
    ("RenewableNonDispatch", None, "RTPV"),
    ("ThermalStandard", "OIL", "IC"),
    ("ThermalStandard", "DISTILLATE_FUEL_OIL", None),
    ("ThermalStandard", "COAL", None),
    ("ThermalStandard", "NG", None),
    ("ThermalStandard", "GAS", None),
    ("ThermalStandard", "OTHER_GAS", None),
    ("ThermalStandard", "NATURAL_GAS", None),
    ("ThermalStandard", "NUCLEAR", None),
    ("ThermalStandard", "NUC", None),
    ("ThermalStandard", "SYNC_COND", "SYNC_COND"),
    ("ThermalStandard", "OTHER", "OT"),
    ("ThermalStandard", "AG_BIPRODUCT", None),
    ("ThermalStandard", "GEOTHERMAL", None),
    ("ThermalStandard", "STORAGE", "CE"),
    ("ThermalStandard", "MUNICIPAL_WASTE", None),
    ("ThermalStandard", "WOOD_WASTE", "OT"),
    ("ThermalStandard", "WOOD_WASTE", "GT"),
    ("ThermalStandard", None, "OT"),
    ("ThermalStandard", None, "ST"),
    ("ThermalStandard", None, "GT"),
    ("ThermalStandard", None, "CA"),
    ("ThermalStandard", None, "CT"),
    ("ThermalStandard", None, "CC"),
    ("EnergyReservoirStorage", "STORAGE", None),
    ("EnergyReservoirStorage", None, "BA"),
]
