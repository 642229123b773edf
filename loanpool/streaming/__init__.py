"""Incremental versions of the history summaries, fed by Structured Streaming."""
