"""admart: a Spark-native warehouse for ad-delivery and user-action logs.

Raw, day-partitioned ad sessions and user actions become a customer detail
table, channel and demographic marts, scored actions and daily user scores,
plus a set of reports built from them. Every job is a DataFrame plan: the
business day is a column, so one plan serves one day or a whole backfill.
"""

__version__ = "0.1.0"
