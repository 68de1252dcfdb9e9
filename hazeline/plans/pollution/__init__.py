"""Analyses of air pollution by time and weather conditions."""
