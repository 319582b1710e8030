"""Batch jobs that modify a store. Each job commits its tables atomically."""
