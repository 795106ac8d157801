"""Readers and writers for the platform's raw files and exports."""
