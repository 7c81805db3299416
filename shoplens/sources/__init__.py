"""Readers for the stored shop tables and the raw request logs."""
