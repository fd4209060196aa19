"""Readers: project tables, the receipt topic, the staged archive and staged CSV."""
