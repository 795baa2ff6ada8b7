"""Readers for the raw logs, the station list and landed weather documents."""
