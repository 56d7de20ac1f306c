"""Column expressions used across the planning jobs."""
