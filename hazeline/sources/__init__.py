"""Readers for tables, downloads and reports, and writers for tables and exports."""
