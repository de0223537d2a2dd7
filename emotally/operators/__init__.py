"""DataFrame transformations shared by the batch jobs, streams and reports."""
