"""Jobs that model PM2.5 as a function of weather."""
