"""Jobs over a folder of input tables: one function per report, taking (spark, data_dir).

``customers``, ``funnel``, ``sales`` and ``prospects`` hold the reports of
each business area; the ``run_*`` functions are the end-to-end jobs that
write their tables.
"""
