"""Readers and writers: Parquet, CSV, Arrow IPC, JDBC, versioned outputs, keyed tables."""

from cohortwright.sources.arrow_ipc import scan_arrow_ipc
from cohortwright.sources.csv import scan_csv
from cohortwright.sources.formats import scan_source
from cohortwright.sources.jdbc import scan_sql
from cohortwright.sources.keyed import KeyedTable, keep_largest
from cohortwright.sources.parquet import nan_to_null, scan_parquet, scan_table
from cohortwright.sources.schemas import EVENT_TABLES, HOSPITAL_SCHEMAS, SPINE_TABLE
from cohortwright.sources.sinks import latest_version, read_latest, sink_parquet, write_version

__all__ = [
    "scan_arrow_ipc",
    "scan_csv",
    "scan_source",
    "scan_sql",
    "KeyedTable",
    "keep_largest",
    "nan_to_null",
    "scan_parquet",
    "scan_table",
    "HOSPITAL_SCHEMAS",
    "EVENT_TABLES",
    "SPINE_TABLE",
    "sink_parquet",
    "write_version",
    "read_latest",
    "latest_version",
]
