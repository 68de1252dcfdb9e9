"""Cross-station analyses by neighbourhood, city and province."""
