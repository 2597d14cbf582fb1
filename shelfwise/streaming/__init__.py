"""Structured Streaming jobs: continuous CSV ingest and live sales totals.

Every stream writes through ``foreachBatch`` into one folder per
micro-batch id, with ``overwrite``.  The checkpoint's offset log pins which
files a batch read, so a batch replayed after a stop rewrites the same
folder with the same rows: nothing is lost or counted twice.  Live totals
are additive partial aggregates per batch; readers sum the partials, so a
record landing weeks late simply adds to its own week's total and no
watermark ever drops it.
"""
