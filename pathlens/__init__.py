"""pathlens: product analytics over mobile-app clickstreams, on Spark DataFrames.

The library reads four daily-sharded tables (nested event bundles, flat events,
signups and profile snapshots) and builds session paths, signup cohorts,
follow-up rates and weekly growth accounting from them.  Every operator takes and
returns DataFrames; nothing is collected to the driver unless the result is a
bounded aggregate.
"""

__version__ = "0.1.0"
