SELECT * EXCLUDE (path_id, value) FROM ${attribution.path_shares}
