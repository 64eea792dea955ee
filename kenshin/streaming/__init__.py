"""Incremental jobs: a restartable stream of arriving claim rows, and keyed upserts."""
