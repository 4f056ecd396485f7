"""Maintenance jobs that repair, reorganize and aggregate stored tables."""
