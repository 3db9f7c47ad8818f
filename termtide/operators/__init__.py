"""DataFrame-to-DataFrame transformations, independent of storage paths and shared by all jobs."""
