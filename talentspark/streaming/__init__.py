"""Incremental jobs on Structured Streaming: scoring, feedback, drift and telemetry counts.

Every job uses ``foreachBatch`` and writes each micro-batch's output under
its own ``batch_id`` folder with overwrite.  A batch replayed after a failure
(Spark replays the same offsets under the same id) rewrites the same folder,
so outputs are exactly-once without any external transaction, and the
checkpoint lets a stopped query resume where it left off.  Results are read
as the union of batch folders; nothing is held only in stream state.
"""
