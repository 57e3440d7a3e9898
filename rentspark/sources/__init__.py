"""Readers for the input tables and parsers for each portal's responses."""
