"""Readers for the meter tables and parsers for raw uploads and weather files."""

from loadsurge.sources.tables import read_table

__all__ = ["read_table"]
