"""Batch jobs. Each takes its inputs and an output path, and publishes durable tables."""
