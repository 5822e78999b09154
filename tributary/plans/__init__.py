"""Named jobs and reports.  Each is a function ``(spark, folder)`` that reads
the landed tables in ``folder`` and returns a DataFrame; jobs that land data
write under the session's checkpoint folder (see ``tributary.workspace``)."""
