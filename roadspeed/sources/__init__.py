"""Readers and writers: feed text, typed tables, road networks, results, map layers."""
