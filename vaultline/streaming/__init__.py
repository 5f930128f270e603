"""Structured Streaming sinks that keep vault targets current from arriving extracts."""
