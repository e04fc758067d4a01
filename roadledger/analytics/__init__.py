"""Accident analytics by time, location, severity and circumstance."""
