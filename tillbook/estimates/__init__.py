"""Approximate aggregations that use small, mergeable sketches to avoid shuffling every row."""
