"""Structured Streaming jobs that process incoming files.

Each job stores its checkpoint and tables in one output directory and returns the running query. By
default it processes all available data and stops, resuming from the checkpoint on restart. Given a
trigger ``interval`` such as ``"10 minutes"``, it keeps running.
"""
