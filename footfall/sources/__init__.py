"""Readers and writers for sightings, payloads and relational staging tables."""
