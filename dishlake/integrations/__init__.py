"""Integrations: declarative mappings from CSV layouts to warehouse columns."""
