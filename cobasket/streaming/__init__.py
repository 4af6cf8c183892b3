"""Streaming and incremental jobs over the review feed.

Sources are file streams over the reviews table. Every query keeps a
checkpoint, so a restarted run resumes exactly where the last one stopped.
Sinks written from ``foreachBatch`` put each micro-batch in a fresh attempt
folder and then record it in an append-only commit log; readers take one
committed attempt per batch id, so a replayed batch counts once and nothing
is ever overwritten.
"""
