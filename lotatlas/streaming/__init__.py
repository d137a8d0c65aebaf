"""Structured Streaming jobs that update tables incrementally as files arrive.

Jobs keep all their state in Spark's keyed state store (see `state`), so a micro-batch's cost depends only on its own
rows and it never reads earlier output. Each batch writes the rows for changed keys to a numbered Parquet folder, and
readers select the latest rows for each key (see `outputs`).

Rows may be duplicated or arrive days late, and none may be dropped, so no job sets a watermark. Each job processes
the available files and returns its result table. When restarted with the same `store_dir`, it resumes with the
unprocessed files. Results do not depend on batch boundaries or restarts. `pacing` forwards the `files_per_batch`,
`every` and `batches_per_merge` options to `runner.StreamJob`.

The `.sql` files define each result table as a DuckDB batch query, which the tests compare with the streaming output.
"""
