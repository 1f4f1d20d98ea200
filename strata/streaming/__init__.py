"""Structured Streaming versions of the ingest and change jobs.

Every stream writes, per micro-batch, rows that are safe to see twice into a
log folder tagged with the batch id, through ``foreachBatch``; the checkpoint
records which input each batch held, so after a stop the stream resumes with
no input skipped, and a batch replayed after a failure only repeats rows that
the fold collapses. The current state is a distributed fold over a base table
and the log, which keeps each micro-batch's cost proportional to the batch,
not to the table.
"""
