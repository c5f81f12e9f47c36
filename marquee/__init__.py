"""marquee: Spark jobs that turn raw movie-metadata exports into clean tables and reports.

Subpackages:

- ``functions``: column expressions (missing-value tokens, money text, patterns, list parsing).
- ``sources``: reading the raw feed, landed export objects, stored tables and JDBC targets.
- ``operators``: reusable DataFrame operators (ordered dedupe, top-k, constraints, merges,
  graph iterations, sketches, models).
- ``plans``: the jobs themselves (loads, reports, feed-quality and analytics queries).
- ``streaming``: Structured Streaming versions of the loads and monitors.
"""

__version__ = "0.1.0"
