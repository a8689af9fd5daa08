"""Structured Streaming jobs over the departures feed and the request log.

Every job records its progress in a checkpoint folder, so a stopped or
failed job restarts where it left off without losing or repeating rows.
"""
