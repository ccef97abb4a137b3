"""Readers, writers and tables persisted between job runs."""
