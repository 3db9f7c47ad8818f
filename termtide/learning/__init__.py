"""Models and similarity measures built on the TF-IDF vectors of the current corpus."""
