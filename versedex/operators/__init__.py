"""DataFrame-to-DataFrame operators: analysis, weighting, search and the rest."""
