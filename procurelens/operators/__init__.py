"""Reusable DataFrame operators: reconciliation, nearest neighbours, dedup, sampling, components."""
