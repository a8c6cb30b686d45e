"""Structured Streaming jobs that keep lake and database tables up to date with exactly-once semantics.

Each function starts a query and returns it. By default the query processes all available input and
then stops, which suits scheduled runs; with an ``interval`` it keeps running.
"""
