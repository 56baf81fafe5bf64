"""Batch jobs that write to a ``Store``. Each can be safely interrupted and rerun."""
