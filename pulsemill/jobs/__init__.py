"""Scheduled batch jobs that read the logs and update stored tables."""
