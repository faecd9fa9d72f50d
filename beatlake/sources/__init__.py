"""Readers for broker envelopes (batch and streaming) and stored tables."""
