"""Exact analyses of profit, customers, products and baskets beyond the four standard reports.

An ``enriched_df`` argument holds order lines with their multiplicity in the ``Copies`` column, as
returned by ``enrich_with_multiplicity``.
"""
