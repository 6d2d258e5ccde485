"""Deadline, workload and volume reports built from the history and the activity log."""
