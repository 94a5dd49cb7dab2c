"""Whole-run plans: the weekly pricing run, its report queries and the weekly backfill."""
