SELECT * EXCLUDE (origin, accepted) FROM snapshot_groups WHERE origin = 'landing'
