"""Warehouse models: staging, snapshots, dimensions, aggregates, facts and trends."""
