"""Ingestion of web pages into a table of geocoded countries: fetch, scrape, geocode, load."""
