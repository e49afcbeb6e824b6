"""hookline: phishing-URL feature extraction, crawl joins and classifier evaluation on Spark.

The library turns a labelled URL list and what a crawler stored for it (page bodies,
robots.txt files, TLS issuers) into 42 page features, joins the 53 listed
attributes, prepares a design matrix, and fits and evaluates a soft-voting ensemble.
Every step is a DataFrame-to-DataFrame function; jobs in ``hookline.plans`` read the
four tables from a folder and return result DataFrames.
"""

__all__ = ["schema", "session"]
