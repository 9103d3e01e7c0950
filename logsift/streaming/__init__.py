"""Structured Streaming jobs: incremental ingest, streaming curation and live counts.

Every stream writes through ``foreachBatch`` into ``batch_id=N`` folders and
overwrites that folder on a replay, so a batch re-run after a failure never
doubles rows.  Progress lives in a checkpoint folder next to the table it
feeds; resetting a table means starting both afresh in a new folder.
"""
