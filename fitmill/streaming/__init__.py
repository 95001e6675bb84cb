"""Streaming jobs that update tables incrementally as input files arrive.

Each job takes a session, the data directory and an `output_dir`, processes all available files, and
returns its output table. Rerunning with the same `output_dir` resumes where the job stopped, with
exactly-once semantics. No job sets a watermark, so late data is never dropped. The `read_*`
functions let other applications read a job's table, even while the job is running.
"""
