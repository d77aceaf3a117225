"""Readers for raw tables and delivered files, and writers for tables and CSV exports."""
