"""packwise: seasonal purchase planning as Spark DataFrame jobs.

Buyers score each SKU from 0 to 10 in each market; a unit budget per
(division, market) is split across the division's SKUs in proportion to
score, in whole packs (dozens by default), by the largest-remainder method.
Around that core the package loads and cleans the raw catalog and budget
sheets, applies buyers' score edits, reports totals and assortment coverage,
and rolls sales history files from many countries up into monthly trends.

Subpackages:

* ``functions``  -- Column expressions (score parsing, CSV fields, labels).
* ``sources``    -- readers and cleaners for the raw tables, and writers.
* ``operators``  -- DataFrame -> DataFrame operators (apportionment, reports).
* ``plans``      -- named end-to-end queries and jobs with output locations.
* ``streaming``  -- Structured Streaming versions of the ingest and edit flows.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
