"""The jobs over arriving data: Structured Streaming queries that append to
folders and restart from a checkpoint without losing or repeating rows."""
