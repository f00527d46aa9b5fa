"""Specifications, the cohort job, checkpoints and runnable jobs."""
