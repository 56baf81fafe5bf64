"""Structured Streaming jobs that incrementally update tables in a ``Store``.

Each function starts a query and returns it. Without an ``interval``, the query processes all available data
and stops. When restarted on the same store, it resumes from its checkpoint.
"""
