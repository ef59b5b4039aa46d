"""DataFrame operators: joins and nesting, change feeds, quality reports, matching, graphs, topics."""
