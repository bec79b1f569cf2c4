"""Data profiling for loan tables and file batches ahead of downstream processing."""
