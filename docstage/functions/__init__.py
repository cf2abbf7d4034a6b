"""Column expressions shared by the jobs: JSON value tests, coercions and dates."""
