"""The profit pipeline: enrich the raw tables, aggregate profit and build the four reports."""
