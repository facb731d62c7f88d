"""Structured Streaming jobs that incrementally update warehouse tables and resume from checkpoints."""
