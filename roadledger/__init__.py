"""Curate, publish and analyse highway incident records with Apache Spark."""

__version__ = "0.1.0"
