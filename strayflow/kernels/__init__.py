"""Vectorised helpers that run inside tasks, on one Arrow batch at a time."""
