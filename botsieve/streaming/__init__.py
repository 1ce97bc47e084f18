"""Structured Streaming jobs: sources, triggers and batch-keyed sinks wired
around the same operators the table jobs use."""
