"""Audits of the history's contents and completeness, and of the impact of a merge."""
