"""Structured Streaming jobs: incremental current replies, hourly note counts, resumable labelling."""
