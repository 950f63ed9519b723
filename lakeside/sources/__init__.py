"""Readers for the shop tables and writers/readers for exchange formats."""
