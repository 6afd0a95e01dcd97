"""DataFrame-to-DataFrame operators: cleaning, counting, joining, scoring, ordering, analysis."""
