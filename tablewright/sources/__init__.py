"""Readers for external data: files, manually maintained CSV, SQL databases and loader output."""
