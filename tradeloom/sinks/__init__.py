"""Writers for Parquet and CSV datasets, and for tables that are updated in place."""
