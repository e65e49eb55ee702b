"""Spark analytics for a retail prize-draw campaign.

Farmers buy crop inputs at retailers; each purchase is a draw entry. The library loads the
campaign's source tables (retailers, entries, stock ledger, inventory) into a raw layer, refines
them into cleaned tables, builds a reporting star schema and answers dashboard, data-quality,
stock and farmer questions. Every step is a Spark DataFrame plan, so it scales with the cluster.
"""

__all__ = ["session", "schemas"]
