"""Structured Streaming version of the profit job.

Order lines can arrive months late and must still be counted, so no job here uses a watermark,
which would drop them. Results do not depend on arrival order, batch boundaries or restarts.
"""
