"""renewlens: membership renewal and retention analytics on Spark.

From a history of membership terms and side tables of donations, addresses, scholarships,
programme attendance and household ages, the package computes cohort renewal reports that
hide figures not yet final, renewal timing and seasonality distributions, a logistic model
of renewal with odds ratios, and a one-row-per-member profile with key-quality audits.

Subpackages:

* ``functions``: column expressions (cleaning, date parsing, exact rounding, labels).
* ``sources``: declared schemas, readers and writers.
* ``operators``: DataFrame-to-DataFrame analysis operators.
* ``plans``: jobs that read the tables of a folder and compose operators.
* ``streaming``: incremental ingest, refresh and merge jobs.
"""

__version__ = "0.1.0"
