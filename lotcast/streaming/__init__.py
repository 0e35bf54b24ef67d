"""Structured Streaming versions of the recurring jobs.

Every stream reads its table with a declared schema, keeps progress in a checkpoint
under the shared work folder, and writes each micro-batch with ``foreachBatch`` into a
folder named by the batch id, overwriting it: a batch retried after a failure replaces
its own output instead of adding a second copy, so restarts neither lose nor repeat
rows.
"""
