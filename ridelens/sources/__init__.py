"""Readers and writers for the booking export, the coordinate cache and results."""
