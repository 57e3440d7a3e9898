"""Rental market analytics based on the collected offers."""
