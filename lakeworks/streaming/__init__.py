"""Structured Streaming jobs: incremental loads that resume from their checkpoints."""
