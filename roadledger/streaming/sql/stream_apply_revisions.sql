SELECT * FROM {latest_revisions}
