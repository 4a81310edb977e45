"""Streaming jobs over incoming extract files.

Compliance does not allow dropping late data, so there are no watermarks. Regardless of arrival order, batch
boundaries and restarts, a stream produces the same tables as a batch run over all rows.

The cost of a micro-batch scales with its input. Spark's state store tracks the date partitions of each key, so a
batch appends its new keys and reads or rewrites only the partitions containing the keys it updates.

Each job processes the available files, stops, and returns its stored result; rerunning it with the same
``output_dir`` resumes with any new files. If ``poll_seconds`` is set, it keeps running instead.
"""
