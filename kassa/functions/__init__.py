"""Column expressions shared by batch and streaming jobs. None of them uses Python UDFs."""
