"""Batch jobs that validate inputs, chain operators and publish outputs."""
