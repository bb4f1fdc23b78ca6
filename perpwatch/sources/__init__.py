"""Reading the stored tables and landed frames, and writing job outputs."""
