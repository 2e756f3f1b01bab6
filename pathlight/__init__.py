"""pathlight: web-traffic and audience analytics on Spark DataFrames.

The package turns raw page-view logs into sessions, bounce rates and campaign
dwell times; combines sub-service usage, display-ad clicks and shopping logs
into per-user interest signals and scores; and ranks users into fixed-size
audiences per interest category.

Layout:

* ``functions``  -- column expressions (URL, stamp, device, number parsing).
* ``sources``    -- table readers, typed CSV feeds, JDBC sources, writers.
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``plans``      -- end-to-end jobs that read tables from a folder.
* ``streaming``  -- Structured Streaming versions of the log jobs.
"""

__version__ = "0.1.0"
