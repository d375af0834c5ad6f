"""Writers of the jobs' results: keyed tables with upsert, the search index, topics and quarantine."""
