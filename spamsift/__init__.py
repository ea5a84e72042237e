"""spamsift: text classification and model search as Spark jobs.

Labelled message lines are cleaned and tokenized with Spark SQL expressions,
turned into vocabulary-count or hashed TF-IDF features, and scored with Naive
Bayes or logistic regression on a reproducible holdout.  Whole grids of
featurizer and model settings are evaluated in shared passes over the data and
returned as trial tables, from which the best setting is picked.

Subpackages:

* ``sources``    -- schemas and readers for landed lines, manifests, inbound messages
* ``functions``  -- Column-level building blocks (text rules, hashing, ranges)
* ``operators``  -- DataFrame operators (corpus, features, split, models, sketches)
* ``plans``      -- end-to-end jobs: searches, reports, monitoring tables
* ``streaming``  -- Structured Streaming versions of the maintenance jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
