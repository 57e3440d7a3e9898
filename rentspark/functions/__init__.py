"""Column functions composed of Spark built-ins. They never raise on malformed data, regardless of ANSI mode."""
