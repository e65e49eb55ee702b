"""Report, check and analytics jobs over the source tables.

Reports are built lazily from the sources; the two quarantine checks also store the rows
they set aside.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.jobs import inputs
from drawlake.plans import (activity, availability, draw, farmers, forecast, groups, identity, quality, reach,
                            reports, segments, stock)
from drawlake.session import new_work_dir
from drawlake.sources.sinks import overwrite_table


# Dashboard reports -----------------------------------------------------------------------
def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs: total quantity and number of entries."""
    return reports.kpi_summary(inputs.fact(spark, source_dir))


def zone_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries and quantity per zone with shares of the campaign total."""
    return reports.zone_performance(inputs.fact(spark, source_dir))


def state_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries and quantity per zone and state, zone subtotals and a grand total."""
    return reports.state_drilldown(inputs.fact(spark, source_dir))


def retailer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per retailer of the dimension: KPIs, farmers, active days, quantity per entry."""
    return reports.retailer_profile(inputs.fact(spark, source_dir),
                                    inputs.dim_retailer(spark, source_dir))


def mom_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month entries and quantity with changes."""
    return reports.mom_trend(inputs.fact(spark, source_dir))


def daily_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily entries and quantity over the calendar with running totals."""
    return reports.daily_tracking(inputs.fact(spark, source_dir),
                                  inputs.dim_date(spark, source_dir))


def top_retailers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Leading retailers overall, per zone and per state, ties kept."""
    return reports.top_retailers(inputs.leaderboard(spark, source_dir), k)


def campaign_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active, new and returning farmers and active retailers."""
    return reports.campaign_participation(inputs.fact(spark, source_dir))


def geo_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per area with a quartile by entries within each zone."""
    return reports.geo_segmentation(inputs.fact(spark, source_dir))


def inventory_movement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units in and out, net change and movement counts per retailer and month."""
    return reports.inventory_movement_monthly(inputs.ledger(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, quantity, farmers and retailers per product."""
    return reports.product_performance(inputs.enriched(spark, source_dir))


def manufacturer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, quantity, products, farmers and retailers per manufacturer."""
    return reports.manufacturer_summary(inputs.enriched(spark, source_dir))


def hourly_weekday_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries and quantity by weekday and hour."""
    return reports.hourly_weekday_heatmap(inputs.fact(spark, source_dir))


def retailer_daily_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily entries, quantity and farmers per retailer."""
    return reports.retailer_daily_entries(inputs.fact(spark, source_dir))


def dormant_retailers(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Active retailers with no valid entry in the campaign's last ``days`` days."""
    return reports.dormant_retailers(inputs.entries(spark, source_dir),
                                     inputs.retailers(spark, source_dir), days)


def top_farmers(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Farmers with the largest purchased quantity, ties kept."""
    return reports.top_farmers(inputs.profiles(spark, source_dir), k)


# Data-quality checks ---------------------------------------------------------------------
def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations per source table and check."""
    return quality.source_quality_report(
        inputs.retailers(spark, source_dir), inputs.entries(spark, source_dir),
        inputs.ledger(spark, source_dir), inputs.inventory(spark, source_dir))


def entry_quantity_quarantine(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Every raw entry labelled with its quantity rejection reason (NULL if accepted).

    The rejected rows are written to ``<warehouse>/quarantine/lucky_draw``.
    """
    labelled = quality.quantity_rejections(inputs.entries(spark, source_dir))
    root = (warehouse or new_work_dir(spark, "quarantine")).rstrip("/")
    overwrite_table(labelled.where(F.col("reject_reason").isNotNull()),
                    f"{root}/quarantine/lucky_draw")
    return labelled


def orphan_entries_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries at retailer accounts unknown to the retailer master."""
    return quality.orphan_entries(inputs.entries(spark, source_dir),
                                  inputs.retailers(spark, source_dir))


def duplicate_retailer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer accounts held by several retailer records."""
    return quality.duplicate_retailer_accounts(inputs.retailers(spark, source_dir))


def entry_duplicates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry ids on several rows with copies and versions."""
    return quality.entry_duplicates(inputs.entries(spark, source_dir))


def ticket_number_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket numbers issued to more than one entry."""
    return quality.ticket_number_reuse(inputs.entries(spark, source_dir))


def entry_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries by agreement with their linked ledger sale."""
    return quality.entry_ledger_reconciliation(inputs.entries(spark, source_dir),
                                               inputs.ledger(spark, source_dir))


def zone_override_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retailers whose zone the state override changes."""
    return quality.zone_override_audit(inputs.retailers(spark, source_dir))


def retailer_geo_quarantine(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Retailer rows without a usable state, stored in ``<warehouse>/quarantine/retailers``."""
    root = (warehouse or new_work_dir(spark, "quarantine")).rstrip("/")
    path = f"{root}/quarantine/retailers"
    overwrite_table(quality.retailer_geo_quarantine(inputs.retailers(spark, source_dir)), path)
    return spark.read.parquet(path)


def farmer_identity_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mobiles written in several raw spellings."""
    return quality.farmer_identity_variants(inputs.entries(spark, source_dir))


def notification_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notification outcomes per status."""
    return quality.notification_status_summary(inputs.entries(spark, source_dir))


# Stock ledger ------------------------------------------------------------------------------
def inventory_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory balances against the latest ledger balance."""
    return stock.inventory_ledger_reconciliation(inputs.inventory(spark, source_dir),
                                                 inputs.ledger(spark, source_dir))


def ledger_balance_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements whose balance does not follow from the previous one."""
    return stock.ledger_balance_continuity(inputs.ledger(spark, source_dir))


def negative_stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements leaving a negative balance."""
    return stock.negative_stock_movements(inputs.ledger(spark, source_dir))


def stock_on_hand_asof(spark: SparkSession, source_dir: str,
                       as_of: dt.datetime | str = "2025-01-01T00:00:00+00:00") -> DataFrame:
    """Balance of every retailer and product as of an instant."""
    return stock.stock_on_hand_asof(inputs.ledger(spark, source_dir), as_of)


def ledger_monthly_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end closing balance, net change and movements."""
    return stock.ledger_monthly_close(inputs.ledger(spark, source_dir))


def ledger_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements and total change per ledger and actor type."""
    return stock.ledger_type_summary(inputs.ledger(spark, source_dir))


# Farmers -----------------------------------------------------------------------------------
def retailer_unique_farmers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct farmers per retailer account."""
    return farmers.retailer_unique_farmers_approx(inputs.entries(spark, source_dir))


def farmer_unique_retailers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct retailers per farmer."""
    return farmers.farmer_unique_retailers_approx(inputs.enriched(spark, source_dir))


def daily_distinct_farmers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct farmers per day."""
    return farmers.daily_distinct_farmers_approx(inputs.fact(spark, source_dir))


def quantity_quantiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantity percentiles per zone."""
    return farmers.quantity_quantiles_by_zone(inputs.fact(spark, source_dir))


def notification_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate notification delay percentiles per status."""
    return farmers.notification_latency_quantiles(inputs.entries(spark, source_dir))


def farmer_entry_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active days and mean gap between entry dates per farmer."""
    return farmers.farmer_entry_intervals(inputs.fact(spark, source_dir))


def multi_retailer_farmers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Farmers entering through several retailers."""
    return farmers.multi_retailer_farmers(inputs.fact(spark, source_dir))


def farmer_monthly_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Farmer retention by first month."""
    return farmers.farmer_monthly_cohorts(inputs.fact(spark, source_dir))


def shared_farmer_retailer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retailer groups connected through shared farmers."""
    return groups.shared_farmer_retailer_groups(inputs.entries(spark, source_dir))


# Forecast ----------------------------------------------------------------------------------
def daily_entries_forecast(spark: SparkSession, source_dir: str, as_of: str = "2025-03-01",
                           campaign_end: str = "2025-03-31", history_days: int = 28) -> DataFrame:
    """Per-zone daily forecast of entries and quantity from ``as_of`` to the campaign end."""
    return forecast.daily_entries_forecast(inputs.fact(spark, source_dir), as_of, campaign_end,
                                           history_days)


def retailer_stock_cover(spark: SparkSession, source_dir: str, window_days: int = 28) -> DataFrame:
    """Days of stock cover per retailer and product from recent sales."""
    return stock.retailer_stock_cover(inputs.ledger(spark, source_dir), window_days)


def zone_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries and quantity per zone and product with shares of the zone."""
    return reports.zone_product_mix(inputs.enriched(spark, source_dir))


def prize_draw_winners(spark: SparkSession, source_dir: str, seed: str = "campaign",
                       prizes: int = 100) -> DataFrame:
    """Winners of the repeatable prize draw."""
    return draw.prize_draw_winners(inputs.entries(spark, source_dir), seed, prizes)


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that the same farmers buy, for bundles and cross-selling."""
    return draw.product_affinity(inputs.entries(spark, source_dir))


def stock_out_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a retailer had none of a product left."""
    return stock.stock_out_episodes(inputs.ledger(spark, source_dir))


def stock_ageing(spark: SparkSession, source_dir: str,
                 as_of: dt.datetime | str = "2025-04-01T00:00:00+00:00") -> DataFrame:
    """Age of the stock on hand, receipt by receipt."""
    return stock.stock_ageing(inputs.ledger(spark, source_dir), as_of)


def retailer_master_records(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """One record per shop; the table of ids and their shops is stored beside the other tables."""
    path = f"{(warehouse or new_work_dir(spark, 'master')).rstrip('/')}/retailer_masters"
    retailers = inputs.retailers(spark, source_dir)
    overwrite_table(groups.shop_of_retailer(retailers), path)
    return groups.retailer_master_records(retailers, spark.read.parquet(path))


def farmer_return_scores(spark: SparkSession, source_dir: str,
                         cutoff: dt.datetime | str = "2025-03-01T00:00:00+00:00") -> DataFrame:
    """How likely each farmer is to enter again in the coming month."""
    return farmers.farmer_return_scores(inputs.entries(spark, source_dir), cutoff)


# Stock against demand ------------------------------------------------------------------------
def entry_stock_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock in the ledger at the moment of each entry, to find entries for goods that weren't there."""
    return availability.entry_stock_at_sale(inputs.entries(spark, source_dir), inputs.ledger(spark, source_dir))


def stock_out_lost_entries(spark: SparkSession, source_dir: str,
                           start: dt.datetime | str = "2024-10-01T00:00:00+00:00",
                           end: dt.datetime | str = "2025-04-01T00:00:00+00:00") -> DataFrame:
    """Entries lost to stock-outs per retailer and product, to rank where better supply would pay."""
    return availability.stock_out_lost_entries(inputs.entries(spark, source_dir), inputs.ledger(spark, source_dir),
                                               start, end)


def stock_transfer_plan(spark: SparkSession, source_dir: str,
                        as_of: dt.datetime | str = "2025-04-01T00:00:00+00:00") -> DataFrame:
    """Transfers between retailers of one district, before new stock is bought."""
    return availability.stock_transfer_plan(inputs.ledger(spark, source_dir), inputs.retailers(spark, source_dir), as_of)


# Reach, habits and identities ------------------------------------------------------------------
def farmer_reach_by_period(spark: SparkSession, source_dir: str, first_day: dt.date | str = "2025-01-01",
                           last_day: dt.date | str = "2025-03-31", warehouse: str | None = None) -> DataFrame:
    """Distinct farmers in a range of days, per state, zone and overall.

    The daily summaries are stored in ``<warehouse>/daily_reach``; ``reach.farmer_reach`` answers any
    other range from there without reading entries.
    """
    path = f"{(warehouse or new_work_dir(spark, 'reach')).rstrip('/')}/daily_reach"
    overwrite_table(reach.daily_reach(inputs.fact(spark, source_dir)), path)
    return reach.farmer_reach(spark.read.parquet(path), first_day, last_day)


def farmer_entry_bursts(spark: SparkSession, source_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Entries that one farmer made in quick succession, to check for purchases that were split up."""
    return activity.farmer_entry_bursts(inputs.entries(spark, source_dir), gap_seconds)


def possible_same_farmers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mobile numbers that may belong to one farmer, to keep a person from winning twice."""
    return identity.possible_same_farmers(inputs.entries(spark, source_dir))


def retailer_unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with far more or fewer entries than usual, to spot fraud, outages and missing data."""
    return activity.retailer_unusual_days(inputs.fact(spark, source_dir))


def farmer_activity_survival(spark: SparkSession, source_dir: str, idle_days: int = 30) -> DataFrame:
    """How long farmers stay in the campaign, those still active included without bias."""
    return activity.farmer_activity_survival(inputs.entries(spark, source_dir), idle_days)


def farmer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five segments of farmers by how often, how much and how recently they buy, for messages."""
    return segments.farmer_segments(inputs.entries(spark, source_dir))


def product_bundles(spark: SparkSession, source_dir: str, min_share: float = 0.05) -> DataFrame:
    """Three or four products that the same farmers buy, for bundles."""
    return draw.product_bundles(inputs.entries(spark, source_dir), min_share)
