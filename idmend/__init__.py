"""idmend: rule-based national-identifier backfill for large customer tables, on Spark.

The library finds customer records whose national identifier is missing or too short
(recipients), matches them to other records of the same customer (donors) through an
ordered cascade of exact rules, and proposes identifiers with the rule that produced them.
Around that core it offers the snapshot ingest with its key check, profiling queries over
the customer table, change-feed processing (batch and Structured Streaming), entity
clustering, review-log analytics and a learned acceptance score.

Everything is expressed with DataFrame operations so that Catalyst plans the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
