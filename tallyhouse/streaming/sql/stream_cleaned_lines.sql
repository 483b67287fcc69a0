SELECT * EXCLUDE (net, imported_at) FROM delivered
