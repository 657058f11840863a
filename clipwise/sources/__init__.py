"""Readers for raw tables and storage for job outputs."""
