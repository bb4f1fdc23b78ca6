"""Runnable jobs: each reads the stored tables of a folder, runs the operators and,
where the job has a sink, writes its table under the session's shared folder and
returns what it wrote."""
