"""Composite plans: curation, dashboard reports, analyses and runnable jobs."""
