"""Structured Streaming jobs over the chunk queue, the landing directory and the call log.

Each job takes a streaming DataFrame and returns a writer with its checkpoint location set, leaving
the trigger to the caller. All jobs handle late and duplicate rows, and resume after a restart.
"""
