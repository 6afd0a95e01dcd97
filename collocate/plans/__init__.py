"""Whole jobs: the staged collocation job, corpus conversion, run requests and merges."""
