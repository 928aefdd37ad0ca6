"""Declared schemas and readers for the logistics tables and feeds."""
