"""Building blocks that let the batch operators run on Structured Streaming."""
