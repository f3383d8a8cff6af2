"""Batch jobs that modify a warehouse. Each job commits its writes atomically."""
