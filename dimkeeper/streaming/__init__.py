"""Structured Streaming jobs: change streams and observation logs consumed
incrementally, with checkpoints, so a stop and restart neither loses nor
repeats input."""
