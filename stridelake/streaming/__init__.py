"""Structured Streaming jobs that incrementally update stored tables as rows are synced.

Corrections arrive weeks late and must not be dropped, so no watermark could safely evict per-sample
state. History is kept in the stores' Parquet tables instead, and each micro-batch recomputes only the
affected runs, days or athletes, using the same code as the batch build. Results do not depend on
micro-batch boundaries or arrival order.
"""
