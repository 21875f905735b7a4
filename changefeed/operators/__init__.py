"""DataFrame -> DataFrame steps of the change-stream jobs, shared by batch and streaming."""
