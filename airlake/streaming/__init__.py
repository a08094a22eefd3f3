"""Structured Streaming jobs: raw files to the fact table, responses to raw, live daily averages.

All three are restartable from their checkpoint.  Upserts happen in
`foreachBatch`, which is at-least-once; the merges are idempotent, so a
replayed micro-batch changes nothing and the result is exactly-once.
"""
