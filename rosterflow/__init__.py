"""rosterflow: turn enrollment reports into up-to-date course rosters with Spark.

The package is a set of DataFrame -> DataFrame operators that compose with
``DataFrame.transform``:

* ``sources``    read stored report pages, workbooks and the raw stores, and
                 write rosters, history and rejects.
* ``functions``  column expressions: comparison keys, cell parsers, names.
* ``operators``  enrichment, routing, the fill-only roster merge, filters,
                 schema handling and audits.
* ``plans``      whole jobs (distribute a batch, replay the store, pages to
                 rosters, weekly runs) and the named queries over a table folder.
* ``streaming``  the same jobs as incremental Structured Streaming queries.
"""

__version__ = "0.1.0"
