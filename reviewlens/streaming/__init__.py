"""Structured Streaming versions of the analyses, restartable from checkpoints."""
