"""Readers for the departures feed, the request log and the lookup tables."""
