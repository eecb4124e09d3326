"""Whole jobs: stored warehouse builds, loads, refreshes and their entry points."""
