"""Readers and writers for the club's tables."""
