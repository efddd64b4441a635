"""Jobs over a table source, and the clean, model and report stages."""
