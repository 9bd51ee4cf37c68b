"""Column expressions shared by the jobs: dates, text matching, labels, form checks."""
