"""shoplens: Spark-native analytics for a retail sales warehouse.

The library loads a bicycle-shop star schema, cleans raw customer and
transaction extracts, produces sales reports and per-customer window
analyses, and turns batches of exported benchmark reports into
chart-ready tables. Every operator is a plain function that takes and
returns DataFrames, so Catalyst plans the whole job and the same code runs
on a laptop or a cluster.

Subpackages:

* ``functions``  -- column expressions (integer means, month spans, date
  rules, percentage text, numeric guards).
* ``sources``    -- table readers, CSV warehouse loading, report files.
* ``operators``  -- the reports, cleaners, window analyses and benchmarks.
* ``plans``      -- composed jobs such as the nightly refresh.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
