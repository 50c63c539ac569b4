"""Serving layer: dashboard charts, rankings, lookups and history."""
