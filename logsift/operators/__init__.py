"""DataFrame-to-DataFrame building blocks: curation, ingest, reports, detections."""
