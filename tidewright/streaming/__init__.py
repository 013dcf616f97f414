"""Structured Streaming jobs. Each resumes from its checkpoint, and results are independent of batch boundaries."""
