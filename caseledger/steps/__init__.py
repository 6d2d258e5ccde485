"""Standalone queries for each refresh step, for debugging how a history row was derived.

The steps use the same operators as the refresh and expose their intermediate results.
"""
