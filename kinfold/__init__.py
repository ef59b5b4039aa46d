"""kinfold: nest normalized master-data tables into versioned entity events with Spark.

The library reads accounts, their party relations and the parties' addresses,
folds the child rows into one nested change-cell document per account, and
publishes the result as JSON Lines and keyed topic messages.  Around that core
it offers change-feed processing (upserts, history, point-in-time state), data
quality reports, party matching and streaming forms of the same jobs.

Every transformation is a lazy DataFrame plan built from Spark's built-in
expressions; actions happen only in sinks and in the job functions of
``kinfold.plans`` and ``kinfold.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
