"""Live-timing jobs on Structured Streaming."""
