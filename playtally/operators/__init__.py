"""DataFrame operators for cleaning, profiling, ranking, splitting, joining and evaluation."""
