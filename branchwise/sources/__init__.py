"""Table storage at the edges: Parquet layer folders, CSV, JDBC."""

from branchwise.sources.csv_files import export_with_index, read_indexed_csv, read_seed_csv
from branchwise.sources.layers import RunLog, read_table, replace_table, table_path

__all__ = [
    "RunLog",
    "export_with_index",
    "read_indexed_csv",
    "read_seed_csv",
    "read_table",
    "replace_table",
    "table_path",
]
