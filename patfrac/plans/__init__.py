"""Whole jobs: sector runs, report runs, and the catalogue of ready-made jobs over a table folder."""
