"""Structured Streaming forms of the span, trace and log operators."""
