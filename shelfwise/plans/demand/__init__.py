"""Jobs that analyse historical demand."""
