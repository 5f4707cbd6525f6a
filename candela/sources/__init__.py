"""Scans of the landed tables and the sinks that write results."""
