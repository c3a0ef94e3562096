"""Building blocks of the Structured Streaming jobs."""
