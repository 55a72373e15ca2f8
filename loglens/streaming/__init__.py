"""The log monitor as checkpointed Structured Streaming queries."""
