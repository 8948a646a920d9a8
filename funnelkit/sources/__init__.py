"""Stored tables and scans of the raw extracts."""
