"""Crawl planning and monitoring jobs."""
