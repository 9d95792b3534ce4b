"""Reusable column expressions (parsing, hour-ending timestamps, exact money rounding)."""
