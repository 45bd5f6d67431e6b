"""sprintlens: sprint reporting over issue-tracker exports, work logs and team plans, as PySpark jobs."""
