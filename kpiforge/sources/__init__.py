"""Table schemas, readers and writers."""

from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.csv_files import read_csv, read_records, write_csv
from kpiforge.sources.tables import read_table, write_table

__all__ = ["SCHEMAS", "read_csv", "read_records", "read_table", "write_csv", "write_table"]
