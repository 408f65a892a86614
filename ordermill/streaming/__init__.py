"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Each job processes the available data and then stops. When restarted on the same warehouse it resumes from its
checkpoint. Writes are idempotent: a micro-batch replayed after a crash overwrites its own output, so no row is
duplicated. Checkpoints are stored in the warehouse's ``_streams`` folder and must be kept or dropped together with
their tables.
"""
