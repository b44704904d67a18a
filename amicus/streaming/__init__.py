"""Structured Streaming jobs over the change feeds.

Every job reads its feed with ``readStream`` and handles each micro-batch in ``foreachBatch``
with ordinary DataFrame operators. Results go to a *ledger*: a Parquet table partitioned by
batch id, where a replayed batch rewrites exactly its own partition. Together with the
stream's checkpointed offsets this gives exactly-once results across stops and restarts, and
because per-batch results are sums, maxima or sketches, the final table does not depend on
batch boundaries or arrival order.
"""
