"""Readers for the raw extracts and the published exports, and the sinks."""
