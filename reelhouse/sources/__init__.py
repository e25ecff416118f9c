"""Readers for tables and raw files, and catalog registration."""
