"""Jobs that build the daily, weekly and monthly tables."""
