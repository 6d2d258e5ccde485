"""Prediction and clustering models trained on the activity log.

Per-person, per-word and per-case parameters are stored in tables and joined at scoring time, so no
model has to fit in a single machine's memory.
"""
