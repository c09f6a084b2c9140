"""Checkpointed streaming queries that incrementally update stored tables.

Readings may arrive years late and must still be counted, so no query uses a watermark. State is
kept per plant, month or day, never per reading. Replaying a batch after a restart is idempotent.
"""
