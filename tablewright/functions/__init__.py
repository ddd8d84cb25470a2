"""Column expressions shared by the rules, jobs and analytics."""
