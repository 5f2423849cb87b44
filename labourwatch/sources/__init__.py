"""Readers for the stored tables and landed API pages."""
