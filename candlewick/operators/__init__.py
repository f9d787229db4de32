"""Reusable DataFrame operators over many series keyed by ``symbol``."""
