"""Schemas and readers for the landing tables and message topics."""
