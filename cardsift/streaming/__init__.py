"""Structured Streaming jobs. A job restarted with the same ``output_dir`` resumes from its checkpoint."""
