"""Task parameters, the task reports and the named jobs."""
