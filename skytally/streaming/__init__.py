"""Structured Streaming jobs.

Each job takes streaming DataFrames and a ``root`` directory on shared storage for its tables and checkpoint. By
default it processes all available input and returns; the next call resumes from the checkpoint. If ``every`` is set
to a trigger interval, such as ``"10 minutes"``, it keeps running. In both modes its tables are complete after every
batch: no output waits for later input. Watermarks are not used because they would drop the rows of a run that arrives
out of order. Lateness is instead measured against each row's own run time, so results do not depend on run order or
batch boundaries.
"""
