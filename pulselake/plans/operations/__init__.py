"""Warehouse operations: bootstrap, the nightly batch and table maintenance."""
