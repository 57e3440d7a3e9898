"""Spark jobs that load raw rental portal responses into a clean offers table and analyse it."""
