"""Structured Streaming jobs over the call message bus.

Sources: Kafka (``subscribe`` to a topic list) or, for replays and tests, the
landed ``call_messages`` table read as a file stream. Every job checkpoints its
progress; outputs are written per micro-batch into ``epoch=<batch id>``
folders, overwriting that folder when a batch is replayed after a failure, so a
restart neither loses nor repeats output. Results that change, such as windows,
live in tables that change by parts (see :mod:`switchboard.sources.keyed`).
"""
