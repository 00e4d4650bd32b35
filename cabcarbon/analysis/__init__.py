"""Analyses beyond the standard reports, implemented as DataFrame transformations.

Parameter names indicate the expected pipeline stage: ``raw`` for raw trips, ``clean_trips`` for
cleaned trips, and ``trips`` for enriched trips that have passed ``operators.reports.reportable``.
"""
