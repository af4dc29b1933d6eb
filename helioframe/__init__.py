"""helioframe: Spark DataFrame jobs for solar plant telemetry.

The library turns raw half-hourly meter readings into checked, featurized,
chronologically split training tables, profiles them, fits leakage-safe
models per meter and scores model outputs. Every operator is a function of
DataFrames (or of a session and a data folder for whole jobs), so one job
covers any number of sites and meters.
"""

__all__ = ["session"]
