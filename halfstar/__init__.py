"""halfstar: rating analytics and rating prediction on Spark.

The package turns a log of star ratings and a movie catalogue into cleaned, split and
feature-engineered tables, profiles them, fits additive effect models and a matrix
factorization, and compares the models on a held-out validation set. Every step is a
DataFrame-in, DataFrame-out function so that Catalyst plans the whole job.

Subpackages:

* ``sources``   readers for the rating log, the catalogue and raw ``::`` deliveries, and a
                 stage store that writes and resumes named intermediate tables.
* ``functions`` column expressions: calendar features, release years, genre pieces,
                 rating buckets and seeded hash orders.
* ``operators`` table operators: cleaning, splitting, features, effects, factors,
                 evaluation, profiles, densities and trends.
* ``plans``     the end-to-end stages, each writing its tables to the stage store.
* ``streaming`` Structured Streaming jobs over delivered rating lines.
* ``jobs``      one function per named report, taking ``(spark, data_dir)``.
"""

__all__ = ["jobs"]
