"""Readers and writers for input tables, raw CSV and JSON text, and job outputs."""
