"""Tests for rentspark."""
