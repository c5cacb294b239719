"""Keeping current status and accounts up to date from streams of replies."""
