"""corvid: analytics jobs expressed as Spark DataFrame plans.

Five workloads share one set of building blocks:

* ``corvid.plans.checkins``  - visit probabilities from raw check-in logs
* ``corvid.plans.headlines`` - TF-IDF top terms per year from dated headlines
* ``corvid.plans.academic``  - relational reports over university records
* ``corvid.ml``              - distributed tree models and their evaluation
* ``corvid.streaming``       - incremental, restartable stream jobs

Everything is a function from DataFrames (or table paths) to a DataFrame, so
Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
