"""Structured Streaming jobs that incrementally process data received since their last run."""
