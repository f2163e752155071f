"""Writing and reading web archives (WARC, ISO 28500)."""
