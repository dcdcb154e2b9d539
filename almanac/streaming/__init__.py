"""Structured Streaming jobs that update tables and monitoring metrics as files land."""
