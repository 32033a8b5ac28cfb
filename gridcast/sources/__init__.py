"""Sources and sinks: typed table readers, CSV readers and writers."""

from gridcast.sources.tables import (
    GRID_TARGETS_SCHEMA, HOURLY_SMP_SCHEMA, MARKET_QUOTES_SCHEMA, STATION_OBS_SCHEMA,
    TUNING_TRIALS_SCHEMA, read_csv_inferred, read_csv_typed, read_table)
from gridcast.sources.sinks import write_csv, write_partitioned, write_table

__all__ = [
    "GRID_TARGETS_SCHEMA", "HOURLY_SMP_SCHEMA", "MARKET_QUOTES_SCHEMA", "STATION_OBS_SCHEMA",
    "TUNING_TRIALS_SCHEMA", "read_csv_inferred", "read_csv_typed", "read_table",
    "write_csv", "write_partitioned", "write_table",
]
