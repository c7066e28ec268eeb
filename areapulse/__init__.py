"""Spark pipeline for hourly city-area snapshots: raw JSON documents to bronze tables, silver tables and reports."""

__version__ = "0.1.0"
