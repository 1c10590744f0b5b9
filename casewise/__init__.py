"""casewise: Spark-native cleaning, quality, reporting and modelling for case-notification lakes.

The library turns delivered case-notification records (all-text rows, as reporting units send
them) into cleaned Silver tables, Gold summaries, SQL-style reports, model features, fitted
classifiers and rule-assisted triage decisions.  Every step is a DataFrame transformation, so
Catalyst plans it and the work runs wherever the session's executors are.
"""

__version__ = "0.1.0"
