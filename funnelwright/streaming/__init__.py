"""Structured Streaming jobs that keep tables up to date. Each resumes after a restart without data loss or duplicates."""
