"""Jobs that parse landed files and keep stored tables up to date."""
