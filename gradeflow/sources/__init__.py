"""Sources: Parquet entity tables and raw workbook sheet rows."""
