"""The stored warehouse and the jobs and reports that run on it."""
