"""Restartable jobs that read a source, apply operators and update the target tables."""
