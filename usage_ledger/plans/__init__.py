"""Multi-step jobs that read and write tables. Each is safe to rerun after a failure."""
