"""Adherence trends for areas, supervisors and collaborators.

Window functions here run over one row per key and day, week or month, so partition size is bounded by
the date range regardless of how many visits a key has.
"""
