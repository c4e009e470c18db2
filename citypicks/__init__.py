"""citypicks: context-aware place recommendations built as Spark jobs.

The library cleans raw survey exports, map-data extracts, weather responses,
time rules and holiday calendars into silver and gold Parquet layers, then ranks
the best places of one city for each audience segment ("archetype") at a given
local weekday and hour, with weather advice and a popularity fallback for
segments that have no survey answers.

Subpackages:

* ``functions``  -- Column expressions (local clock, CSV field splitting, tie keys, ...).
* ``sources``    -- readers and writers of the lake and of raw inputs.
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, context, ranking, serving).
* ``plans``      -- composed jobs that read named tables and run whole cycles.
* ``streaming``  -- Structured Streaming ingestion and refresh jobs.
"""

__version__ = "0.1.0"
