"""Column expressions shared by the jobs: time arithmetic, text and rates."""
