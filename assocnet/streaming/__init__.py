"""Structured Streaming jobs.

Running aggregates (edge support, network statistics) keep their groups in
Spark's state store and emit only the groups a micro-batch changed
(update mode). Each micro-batch's changes are written to their own delta
folder, tagged with the batch id; the current result is the latest delta of
every key. A restarted query resumes from its checkpoint: committed batches
are not replayed, and a batch replayed after a failure writes a new attempt
folder with identical rows, so nothing is counted twice or lost. Nothing is
ever deleted.
"""
