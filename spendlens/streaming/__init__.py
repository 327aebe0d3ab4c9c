"""Structured Streaming jobs that update warehouse tables as records arrive."""
