"""Readers, writers and stores: page files and archives, trade tables, trade
and bar CSV, the incremental bar store and the backfill poller."""
