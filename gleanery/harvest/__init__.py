"""Harvest repositories into local tables, one time window at a time."""
