"""Data quality checks, audits, profiling and lineage."""
