"""Reusable distributed operators: numbering, history windows, merges, scoring, neighbours."""
