"""Queries of the procurement job, each a function of (spark, folder of input tables)."""
