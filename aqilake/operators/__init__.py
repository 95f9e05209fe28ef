"""Relational operators of the application, all ``DataFrame -> DataFrame``.

* :mod:`.ingest` - feed records to observations, dedupe, insert rule
* :mod:`.daily` - daily roll-up and daily-table merges
* :mod:`.gaps` - gap finding and interpolation
* :mod:`.features` - lag, rolling and target features, split
* :mod:`.models` - baselines and the random forest
* :mod:`.merge` - forecast and location upserts
* :mod:`.alerts` - alert state machine and outbox
* :mod:`.reports` - dashboard and read-API results
* :mod:`.quality` - audits, coverage and the backfill work list
"""
