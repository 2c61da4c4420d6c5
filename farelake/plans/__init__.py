"""The bronze, silver and gold layers, and the job that runs them in order."""
