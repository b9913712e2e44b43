"""gridmill: Spark DataFrame operators for power-system planning studies.

The library turns a utility's raw fleet, grid, weather-profile, load and
simulator-output tables into curated tables and study reports. Every operator
is a function from DataFrames to DataFrames; weather year, sample and case are
ordinary columns, so a single Spark job covers a whole study.

Layout:
    functions/  column expressions (calendar, fleet flags, text parsing, curves)
    sources/    table readers and report writers
    operators/  DataFrame operators grouped by domain
    plans/      study-level jobs taking (spark, folder) that read the tables
    streaming/  Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
