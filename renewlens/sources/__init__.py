"""Sources and sinks: declared schemas, table readers, report and table writers."""

from renewlens.sources.readers import read_csv_export, read_table, table_path
from renewlens.sources.schemas import TABLES
from renewlens.sources.writers import report_csv_path, write_report_csv, write_table

__all__ = [
    "TABLES",
    "read_csv_export",
    "read_table",
    "report_csv_path",
    "table_path",
    "write_report_csv",
    "write_table",
]
