"""Readers for log folders, tables and published reports."""
