"""Declared schemas, readers for the fleet's exports, and job output tables."""
