"""ledgerlight: customer and media analytics as Spark DataFrame jobs.

Cleans retail invoice lines, campaign sends, subscriber snapshots, media
weeks and clickstream logs; builds per-customer features; segments,
scores, evaluates and explains customers; and attributes revenue to media
channels.  Every operator takes and returns DataFrames so the work is
planned by Catalyst and runs on the cluster.
"""

__version__ = "0.1.0"
