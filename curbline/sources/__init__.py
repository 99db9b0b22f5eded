"""Readers and writers for flat tables, the trip data lake, CSV reports and incremental job state."""
