"""Helpers to compare a report with its reference SQL."""
