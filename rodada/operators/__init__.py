"""Reusable DataFrame operators: counts and shares, statistics, geometry, clustering, order, missing data."""
