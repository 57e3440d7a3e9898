"""Sinks for file-based tables, feeds and a relational database. Sinks never delete files."""
