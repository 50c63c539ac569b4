"""The layered Parquet warehouse: table definitions, atomic writes, merges and maintenance."""
