"""Reusable DataFrame transformations. Storage paths are handled by the jobs in ``plans``."""
