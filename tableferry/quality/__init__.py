"""Data quality checks and estimates to run before and after loads. None modifies a target."""
