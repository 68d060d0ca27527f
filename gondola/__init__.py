"""gondola: supermarket price data as Spark DataFrame jobs.

Landed catalogue pages become canonical offers, offers fold into a per-listing
price state, listings publish a classified product catalogue with price
facts, and equivalent products are matched by trigram similarity. See
:mod:`gondola.plans.jobs` for every job by name.
"""
