"""Readers: landed tables, the topic (batch and stream), the profile API."""
