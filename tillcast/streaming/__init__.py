"""Structured Streaming versions of the batch jobs, reading files from a landing folder.

No job uses a watermark, because sale lines must be counted however late they arrive. Each job keeps its checkpoint
in its output folder and writes micro-batches idempotently, so a stopped job can safely be restarted.
"""
