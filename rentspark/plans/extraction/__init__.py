"""Jobs that parse ingested documents and free text into rows and typed values."""
