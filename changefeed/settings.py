"""Defaults of the change-stream jobs, gathered in one place.

Every job takes these as arguments; the values below are the ones the
dashboard uses when nothing else is configured.
"""

from __future__ import annotations

# Topic carrying the order database's change messages.
ORDER_TOPIC = "cdc.ins_order"
# Source tables of orders, whose inserts are new ones, and of payments, and their database.
ORDER_TABLE = "t_policy_user"
PAYMENT_TABLE = "t_order_pay"
ORDER_DATABASE = "ins_order"
# Topics whose messages the change counter reads: user, order, ware and cms.
COUNT_TOPICS = ("cdc.ins_user", "cdc.ins_order", "cdc.ins_ware", "cdc.ins_cms")
# Prefix put before a database name to form a counter key.
KEY_PREFIX = "dx-"
# Counter keys the dashboard shows, in display order.
SHOWN_KEYS = ("dx-ins_user", "dx-ins_order", "dx-ins_ware", "dx-ins_cms")
# Business days are calendar days at this fixed UTC offset.
BUSINESS_UTC_OFFSET = "+08:00"
# A complete order carries a phone of this many characters; its first
# PREFIX_LENGTH characters select the region.
PHONE_LENGTH = 11
PREFIX_LENGTH = 7
# Window lengths in seconds: order release and counter refresh, and order batches.
COUNT_WINDOW_SECONDS = 30
BATCH_WINDOW_SECONDS = 5
# Tags carried by every dashboard message.
ORDER_PROJECT = "order-location"
COUNT_PROJECT = "change-count"
SOURCE_TAG = "dx"
# Hash keys of the saved counter snapshot: the live one and a saved earlier version.
LIVE_HASH_KEY = "dash:change-count"
VERSIONED_HASH_KEY = "dash:change-count:v0"
# Division written with every archived daily total.
DIVISION = 1
# Consumer groups of the two live jobs.
ORDER_GROUP = "order-location"
COUNT_GROUP = "change-count"
# Business day a cold start assumes when none is given.
FIRST_DAY = "2026-06-01"

