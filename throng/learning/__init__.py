"""Learn taxonomies and interval boundaries from data, and train classifiers to measure a release's utility."""
