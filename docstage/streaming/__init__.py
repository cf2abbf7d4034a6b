"""The loads as Structured Streaming jobs over a landing folder."""
