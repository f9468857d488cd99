"""Staging tables, intermediate models and marts, each implemented as a DataFrame transformation.

The query plans rely on two cardinality bounds. After staging, a run has at most one sample per recorded
second and an athlete at most one row per calendar day, so windows over those are safe. Runs and samples
per athlete are unbounded and skewed (a club account may own a third), so they are never sent to a single task.
"""
