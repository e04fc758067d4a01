"""Batch jobs for curation, publication and table maintenance."""
