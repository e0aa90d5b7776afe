"""lodgelink: entity resolution for vacation-rental listings on Spark.

Listings of one property appear on several platforms under different ids. This
package cleans the listings export, fills missing attributes from scraped side
tables, tags each row with a geohash cell, scores cross-platform pairs inside
zipcode blocks with weighted rules, links pairs that reach a threshold and
merges the links into groups with a distributed connected-components job.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole job and no Python runs per row.

Modules:

- ``lodgelink.functions``: column expressions (trimming, strict number
  parsing, geohash, page extraction).
- ``lodgelink.sources``: readers and writers for the listings export, the
  scrape tables, stored pages and the job outputs.
- ``lodgelink.operators``: table operators (cleaning, filling, row ids,
  blocking and scoring, connected components, grouping, page scraping).
- ``lodgelink.plans``: end-to-end jobs and reports built from the operators.
- ``lodgelink.streaming``: Structured Streaming versions of the jobs that
  follow a growing page store or listings feed.
"""

__version__ = "0.1.0"
