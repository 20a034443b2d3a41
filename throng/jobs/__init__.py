"""End-to-end jobs that read input, write results to a new folder, and report on the run."""
