"""Typed readers and writers for the scorer's tables."""
