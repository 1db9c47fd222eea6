"""Incremental ingest and continuously maintained aggregates with Structured Streaming.

Sources are folders that files arrive in; progress lives in a checkpoint folder,
so a stopped job restarts where it left off. Each micro-batch is written to its
own ``batch_id=<n>`` folder with an overwrite, so a batch that is replayed after
a failure replaces its own output instead of adding it twice.
"""
