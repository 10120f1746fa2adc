"""Structured Streaming jobs: file ingestion with exactly-once sinks, and
stateful aggregations over the activity stream.

Every job keeps its progress in a checkpoint folder, so a restart continues
where the last committed micro-batch ended. Jobs run with the
``availableNow`` trigger by default: they process everything that has
arrived, in bounded micro-batches, and stop; a scheduler can rerun them.
"""
