"""Examples of user-supplied code for the jobs."""
