"""Structured Streaming versions of the batch jobs.

Reports can arrive years late and out of order, so these streams use no watermarks and never drop
late data. Each resumes from its checkpoint, and each sink is idempotent when a batch is replayed.
"""
