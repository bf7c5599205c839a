"""roleboard: a Spark-native analytics engine for scraped job postings.

It folds scraped postings into a deduplicated, versioned master table,
normalises noisy titles into roles, and reports salary, posting counts and
skill demand per role and period. Every step is a DataFrame transformation
that Catalyst can plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
