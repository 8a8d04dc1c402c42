"""Structured Streaming jobs that keep warehouse tables up to date.

No job drops late rows or depends on arrival order or micro-batch boundaries.
"""
