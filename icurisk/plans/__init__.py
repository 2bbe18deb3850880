"""The experiments assembled from the operators, and jobs that run them over a table folder."""
