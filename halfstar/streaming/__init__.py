"""Structured Streaming jobs over delivered rating lines, restartable from checkpoints."""
