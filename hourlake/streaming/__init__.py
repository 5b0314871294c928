"""Structured Streaming jobs. Each processes all available input, then stops."""
