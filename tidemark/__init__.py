"""tidemark: trend, sentiment and word-count jobs over mail archives and page text.

The library is a set of plain functions:

* ``tidemark.functions``  -- Column -> Column expressions (header parsing, text
  normalisation, tokenising, sentence splitting, lexicon scoring).
* ``tidemark.operators``  -- DataFrame -> DataFrame steps, usable with
  ``DataFrame.transform``.
* ``tidemark.sources``    -- readers and writers for the tables and stores.
* ``tidemark.plans``      -- whole jobs that take a session and the folder holding
  the input tables and return the result DataFrame.
* ``tidemark.streaming``  -- the incremental forms of the mail jobs.

Every step is declared with the DataFrame API so that Catalyst can prune,
push down and pipeline; nothing that grows with the data is collected.
"""

__version__ = "0.1.0"
