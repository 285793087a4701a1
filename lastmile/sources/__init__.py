"""Typed table scans, versioned writes, CSV exports and parameterised SQL."""
