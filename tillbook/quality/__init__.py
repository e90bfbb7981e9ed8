"""Data quality checks that measure what the profit job would drop, duplicate, merge or misparse."""
