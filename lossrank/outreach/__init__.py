"""Worklists that prioritize accounts for a collections team to contact."""
