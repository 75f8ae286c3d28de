"""The jobs on Structured Streaming: feed ingest, batch upsert, failure alerts."""
