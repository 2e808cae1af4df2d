"""Readers for the stored tables and for text folders."""
