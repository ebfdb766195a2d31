"""Continuous landing of export rows with Structured Streaming."""
