"""Lightweight models trained with Spark aggregations."""
