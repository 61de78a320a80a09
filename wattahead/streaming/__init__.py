"""Tables that are updated incrementally as readings and forecasts arrive.

A reading can arrive days late and must still update its hour, so no watermark could safely evict
Spark's built-in streaming state. State is stored in tables instead. Each micro-batch appends to
them, recomputes only the affected keys from the affected days, and upserts the results. Writes
are identified by batch name, so replaying a batch after a failure is idempotent.
"""
