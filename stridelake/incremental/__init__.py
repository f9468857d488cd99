"""Incremental tables that merge batches of new, late-arriving and corrected rows without a full rebuild.

Every store exposes `apply(batch_id, ...)` and `read()`. Batch ids increase monotonically. Each table in a
store tracks the batches it has committed, so replaying a batch, whether it completed or was interrupted,
is idempotent.
"""
