"""Structured Streaming jobs that keep warehouse tables up to date.

Each job returns a ``DataStreamWriter``, so the caller chooses the trigger and starts it. Accepting
arbitrarily late data rules out a watermark, and without one Spark's state store would grow without
bound. State is therefore kept in the tables, and each batch writes only the affected keys or days.
"""
