"""End-to-end load and repair jobs that orchestrate sources, operators and targets."""
