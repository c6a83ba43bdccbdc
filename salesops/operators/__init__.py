"""DataFrame-to-DataFrame operators, grouped by business area.

``customers``: audit and cleaning of customer records.  ``funnel``: web
funnel analysis.  ``sales``: monthly sales performance.  ``prospects``:
revenue-upside simulation for hotel prospects.  ``distributions``:
per-group percentiles, histograms and densities.  ``reshape``: metric
tables, shares and ranks over aggregated rows.
"""
