"""Shared column expressions for dates, prices, monetary amounts and names."""
