"""Readers for Parquet source tables, JSON order files, XLSX customers and CSV products."""
