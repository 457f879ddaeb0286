"""crmforge: Spark jobs that turn landed CRM API pages into analytics tables.

Landed response pages are unnested into records, checked chain by chain,
kept as last-arrival raw tables, normalized into typed dimensions, a deal
fact and bridge tables, and summarized into deal metrics, either as
repeated batch runs over stored state or as a Structured Streaming query.
"""

__all__ = ["session"]
