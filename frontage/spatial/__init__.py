"""Spatial analysis around properties and businesses: transit stations, traffic counts, competitors and districts."""
