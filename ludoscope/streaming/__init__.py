"""Structured Streaming versions of the catalogue jobs.

Each stream applies its micro-batches with ``foreachBatch`` to stored tables. A
batch that runs again after a stop changes nothing twice: merged rows stay the
same, and published tables carry the number of the batch that they include.
Progress lives in the query's checkpoint folder below the session's checkpoint root.
"""
