"""Structured Streaming jobs that keep reports current as shop tables arrive."""
