"""Structured Streaming jobs: change-feed state, daily activity, running quantile, feed ingest."""
