"""Readers and writers for trip tables and layers."""
