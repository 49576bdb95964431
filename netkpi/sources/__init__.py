"""Readers, writers, declared schemas and file manifests."""
