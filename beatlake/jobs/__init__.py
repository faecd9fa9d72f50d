"""Batch jobs: read an increment after the logged marker, write tables, then log the run."""
