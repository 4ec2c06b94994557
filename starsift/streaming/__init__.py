"""Structured Streaming jobs that incrementally update output tables as review files arrive."""
