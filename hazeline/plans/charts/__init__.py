"""Jobs that build chart datasets."""
