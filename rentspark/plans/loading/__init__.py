"""Jobs that load offers into the rental table, maintain it and export data."""
