"""Structured Streaming versions of the incremental jobs.

Every stream uses the same exactly-once pattern: the source's progress lives in
the stream's checkpoint, and ``foreachBatch`` writes each micro-batch to its own
``batch_id=N`` folder of a change log, replacing that folder if the batch is
replayed after a restart. The stored table is the change log read through an
order-independent merge (``max_by`` on the delivery order), so repeated rows,
late rows and replayed batches never change the result.
"""
