"""Airspace analytics: flight tracks, traffic density and proximity."""
