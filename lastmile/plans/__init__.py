"""Runnable jobs: one per query, plus the validating load and the mixed request log."""
