"""Spark MLlib models trained on rental offers."""
