"""Readers for raw sources and lookups; writers, checksums and manifests."""
