"""Models fitted to the cohort and its history."""
