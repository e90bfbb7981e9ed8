"""Profit reporting for retail orders on Apache Spark.

``tillbook.plans.job.run_job`` is the entry point: it transforms order, customer and product files
into seven named tables and four profit reports. See the README for a guide to the other packages.
"""
