"""Incremental sync from the learning snapshots to the hub.

Users, grades and course enrollments each go through the same steps:

1. *Triage* keeps every snapshot row. Rows that can't be synced get the first applicable rejection
   ``reason``; the others get their matching hub record, if any, as the struct ``hub``.
2. *Change detection* turns accepted rows that are new or modified into import records with
   ``existing_id`` (null when new) and ``record_id``. The comparison needs no additional join.
3. *Import* writes the records as a JSON payload and merges them into the stored hub.
"""
