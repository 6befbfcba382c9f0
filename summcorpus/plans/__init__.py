"""Stage jobs and the named queries over a folder of corpus tables."""
