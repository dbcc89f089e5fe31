"""Structured Streaming versions of the overdue, collected and unstaffed reports."""
