"""Triage queries and the reference SQL for their expected results."""
