SELECT * EXCLUDE (synced_at) FROM stream_sample_ingest
