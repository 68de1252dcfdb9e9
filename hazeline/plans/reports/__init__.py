"""Jobs that process the stored JSON reports of cleaning runs."""
