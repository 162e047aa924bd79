"""Structured Streaming jobs. Each one drains its source with an
``availableNow`` trigger when run as a job (a ``processingTime`` trigger when
run as a service), writes through ``foreachBatch`` sinks that are idempotent by
batch id, and resolves the append-only sink folders on read."""
