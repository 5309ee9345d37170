"""The intake as Structured Streaming queries with checkpointed progress."""
