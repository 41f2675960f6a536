"""Sources: lake tables, landed CSV files, and intermediate tables in the shared folder."""
